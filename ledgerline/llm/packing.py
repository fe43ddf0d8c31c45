"""Packing tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths is packed, so the work on the driver
depends on the sequence length and not on the corpus: patterns of two or three
lengths that fill a sequence exactly are enumerated, their repeat counts are
fitted to the histogram by non-negative least squares and rounded, and what is
left is packed best fit, longest first.  Spark then numbers the pieces of each
length and joins them to the places the plan holds for that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text import slices
from ledgerline.llm.tokens import WORD_VOCABULARY, vocabulary_path, word_encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
TRIPLE_GRID = 64
FIT_ROUNDS = 150


def token_pieces(
    documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Encode ``text``, end each document with ``end_id`` and cut documents
    longer than ``capacity`` into pieces of that length.

    Null and empty texts give one piece holding the end id.  Rows with the same
    or a null ``doc_id`` are documents of their own.  Only ``doc_id`` and
    ``text`` are read.  Columns: doc_id, piece, start, length, ids_crc32 and,
    if asked for, ids (little-endian unsigned 32-bit).
    """
    end = int(end_id).to_bytes(4, "little")
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in slices(batches, "text"):
            rows, pieces, starts, lengths, sums, parts = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        parts.append(part)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(parts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
        # The worker lives on, and its next tasks need the memory.
        encoder.clear()

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of three lengths (0: none), longest first, that add up to the capacity.

    All pairs, and the triples whose shortest length is one of about
    ``TRIPLE_GRID`` spread over the lengths at hand."""
    there = np.zeros(capacity + 1, bool)
    there[lengths] = True
    short = np.unique(lengths[np.linspace(0, len(lengths) - 1, TRIPLE_GRID).astype(int)]) if len(lengths) else lengths
    found = []
    for c in (0, *short.tolist()):
        b = lengths[(lengths >= c) & (2 * lengths <= capacity - c)]
        a = capacity - c - b
        keep = there[a]
        found.append(np.stack([a[keep], b[keep], np.full(keep.sum(), c)], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Repeat counts x >= 0 that bring patterns close to the histogram in the
    least-squares sense, by multiplicative updates, which keep them non-negative."""
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0

    def spread(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], x, size) for k in range(3))
        total[0] = 0
        return total

    wanted = target[patterns].sum(axis=1)
    x = np.full(len(patterns), target.sum() / max(1, 2 * len(patterns)))
    for _ in range(rounds):
        x *= wanted / np.maximum(spread(x)[patterns].sum(axis=1), 1e-9)
    return x


def plan_places(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first, count, sequence, offset) puts the
    pieces numbered ``first`` to ``first + count - 1`` of that length at
    ``offset`` of as many sequences, from ``sequence`` on."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit into {capacity}")
        left[length] = count
    placed = np.zeros(capacity + 1, np.int64)
    places: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        places.append((length, int(placed[length]), count, sequence, offset))
        placed[length] += count
        left[length] -= count

    if left[capacity]:
        sequences = int(left[capacity])
        put(capacity, sequences, 0, 0)
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    repeats = np.ceil(fit_repeats(patterns, left) - 0.5).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        parts = [int(x) for x in patterns[k] if x]
        count = min(int(repeats[k]), *(int(left[x]) // parts.count(x) for x in parts))
        if count > 0:
            offset = 0
            for length in parts:
                put(length, count, sequences, offset)
                offset += length
            sequences += count

    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    opened = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        while left[length]:
            fitting = np.flatnonzero(opened[length:])
            if len(fitting):
                room = length + int(fitting[0])
                sequence, count = rooms[room].pop()
                opened[room] = bool(rooms[room])
            else:
                # As many new sequences as the pieces of this length fill.
                room, sequence, count = capacity, sequences, -(-int(left[length]) // (capacity // length))
                sequences += count
            used = min(count, int(left[length]))
            put(length, used, sequence, capacity - room)
            for rest, first, many in ((room - length, sequence, used), (room, sequence + used, count - used)):
                if rest and many:
                    rooms[rest].append((first, many))
                    opened[rest] = True
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, salts: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces are read twice and must be a stored table.  Lengths are numbered
    in ``salts`` separate runs, so a length that most pieces share is spread
    over as many tasks.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    salts = salts or max(32, int(spark.conf.get("spark.sql.shuffle.partitions")))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    counts = salted.groupBy("length", "_salt").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_count").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_places(histogram, capacity), "length long, _first long, _places long, _sequence long, offset long"
    )
    numbered = salted.withColumn(
        "_row", F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "start"))
    )
    number = F.col("_before") + F.col("_row") - 1
    numbered = numbered.join(counts.select("length", "_salt", "_before"), ["length", "_salt"]).withColumn("_number", number)
    # The plan's size depends on the capacity alone.
    return (
        numbered.join(F.broadcast(places), "length")
        .where((F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_first") + F.col("_places")))
        .withColumn("sequence_id", F.col("_sequence") + F.col("_number") - F.col("_first"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def run_pack_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    vocabulary = vocabulary_path(tokenizer_dir, WORD_VOCABULARY)
    return pack(stored(token_pieces(documents, vocabulary), "token-pieces"))
