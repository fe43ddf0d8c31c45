"""Removal of passages that repeat earlier text, byte for byte.

A byte goes if a string of ``length`` bytes that covers it starts earlier in the
corpus.  Positions are ranked by the string that starts there, and only ties are
compared again over a longer string.  Three things keep the search small.  Neighbouring strings are ranked together, as a group around an anchor
that their content alone determines, so equal strings meet in equal groups.
A group leaves as soon as the string common to its members is unique, or as soon as all of them
together are known to repeat.  What is left is split into smaller groups, whose common
string is longer, until single strings of the full length are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerline.llm.storage import stored
from ledgerline.llm.text import Fingerprints, flat_text, mix, slices

LENGTH = 100
#: Bytes of text ranked at once; the arrays take up to 90 times as much memory.
RANKED_BYTES = 1 << 20
_ROWS = "doc_id long, start long, count int, anchor long, core long, hull long, core_again boolean, hull_again boolean"
_SALT = np.uint64(0x2545F4914F6CDD1D)


def widths(length: int) -> list[int]:
    """Group sizes from the first ranking to the last: down by eighths to 1."""
    found = [1]
    while found[-1] * 8 <= 2 * length // 3:
        found.append(found[-1] * 8)
    return found[::-1]


def anchored_strings(data: np.ndarray, offsets: np.ndarray, length: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all strings of ``length`` bytes inside one document, and the
    anchor of each: the position of the smallest hash among its first ``width``."""
    marks, common = Fingerprints(data), length - width + 1
    at = np.arange(max(0, len(data) - common + 1))
    low = (marks.of(at, at + common) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    anchors = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(anchors)]
    starts = np.flatnonzero(np.arange(len(anchors)) + length <= ends)
    return starts, anchors[starts]


def _first_in_document(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    _, first = np.unique(mix(keys + rows.astype(np.uint64) * _SALT), return_index=True)
    found = np.zeros(len(keys), bool)
    found[first] = True
    return found


def rank_groups(documents: DataFrame, length: int, width: int) -> DataFrame:
    """Groups of up to ``width`` neighbouring strings with two ranks each: of
    the string common to them (core) and of the string they span (hull).

    All strings of a document, or those in its ``spans`` if there is such a column.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RANKED_BYTES):
            data, offsets = flat_text(batch.column("text"))
            if "spans" in batch.schema.names:
                spans = batch.column("spans")
                documents_of = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
                start, count, anchor = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans.flatten().flatten())
                steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                base = offsets[documents_of]
                starts, anchors = np.repeat(start + base, count) + steps, np.repeat(anchor + base, count)
            else:
                starts, anchors = anchored_strings(data, offsets, length, width)
            group = (anchors - starts) // width
            new = np.ones(len(starts), bool)
            new[1:] = (np.diff(anchors) != 0) | (np.diff(group) != 0) | (np.diff(starts) != 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(starts))[: len(first)] - 1
            low, high, anchors, group = starts[first], starts[last], anchors[first], group[first]
            marks = Fingerprints(data)
            core_at = anchors - group * width
            core = marks.of(core_at, core_at - width + 1 + length) + group.astype(np.uint64) * _SALT
            hull = marks.of(low, high + length) + (anchors - low).astype(np.uint64) * _SALT
            rows = np.searchsorted(offsets, low, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows)),
                    pa.array(low - offsets[rows]),
                    pa.array((high - low + 1).astype(np.int32)),
                    pa.array(anchors - offsets[rows]),
                    pa.array(core.view(np.int64)),
                    pa.array(hull.view(np.int64)),
                    pa.array(~_first_in_document(core, rows)),
                    pa.array(~_first_in_document(hull, rows)),
                ],
                names=[part.split()[0] for part in _ROWS.split(", ")],
            )

    return documents.mapInArrow(rank, _ROWS)


def _settle(groups: DataFrame) -> DataFrame:
    """Groups that share their core with another, with ``repeated``: True if
    every string in it starts earlier too, False if only a closer look can tell."""
    cores = groups.groupBy("core").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("core_again").alias("again"),
        F.min("hull").alias("low"), F.max("hull").alias("high"),
    )
    shared = cores.where("first < last OR again").select("core", "first", F.expr("low = high").alias("alike"))
    tied = stored(groups.join(shared, "core"), "tied-groups")
    alike = tied.where("alike").where("doc_id > first OR core_again").withColumn("repeated", F.lit(True))
    unlike = tied.where("NOT alike").drop("first")
    hulls = unlike.groupBy("hull").agg(F.min("doc_id").alias("first"))
    unlike = unlike.join(hulls, "hull").withColumn("repeated", F.expr("doc_id > first OR hull_again"))
    columns = ["doc_id", "start", "count", "anchor", "repeated"]
    return stored(alike.select(columns).union(unlike.select(columns)), "settled-groups")


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans that repeat earlier text: doc_id and ``spans``, an array of
    (start, end) that may overlap.  Documents without any are left out."""
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    found, active = [], texts
    for width in widths(length):
        settled = _settle(rank_groups(active, length, width))
        end = F.col("start") + F.col("count") - 1 + length
        found.append(settled.where("repeated").select("doc_id", F.struct("start", end.alias("end")).alias("span")))
        spans = settled.where("NOT repeated").groupBy("doc_id").agg(
            # In text order; at most one for each byte of the text.
            F.sort_array(F.collect_list(F.struct("start", "count", "anchor"))).alias("spans")
        )
        active = texts.join(spans, "doc_id")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def _cut(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """The rest of a text, the bytes removed and the number of removed runs."""
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, [span["start"] for span in spans], 1)
    np.add.at(edges, [span["end"] for span in spans], -1)
    gone = np.cumsum(edges)[:-1] > 0
    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (gone[:1].sum()))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take out of every text the bytes that repeat earlier text.

    Earlier means a smaller doc_id, or the same document further left; strings
    are judged on the input.  One row per input row, with n_bytes, n_removed,
    n_spans and ``kept``, the remaining bytes, which may split characters, in place
    of ``text`` and of columns with those names.  Null texts count as empty.  Rows without
    a doc_id stay whole; rows that share one must share the text.
    """
    added = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = (text or "").encode()
                kept, removed, runs = _cut(data, spans) if spans else (data, 0, 0)
                rows.append((len(data), removed, runs, kept))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            others = batch.drop_columns(["text", "spans"])
            yield pa.RecordBatch.from_arrays(
                [*others.columns, *columns], names=[*others.schema.names, *(field.name for field in added)]
            )

    documents = documents.drop("spans", *(field.name for field in added)).withColumn("doc_id", F.col("doc_id").cast("long"))
    joined = documents.join(repeated_spans(documents, length), "doc_id", "left")
    return joined.mapInArrow(cut, StructType([*joined.drop("text", "spans").schema, *added]))


def run_remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings seen before."""
    removed = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return removed.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
