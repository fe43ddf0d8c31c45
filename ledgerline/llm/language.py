"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, taken
with the forward algorithm, so no single segmentation has to be right.  The
forward pass runs once for each distinct word of a slice of texts, over arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerline.llm.storage import stored
from ledgerline.llm.text import Fingerprints, Words, flat_bytes, flat_text, slices
from ledgerline.llm.tokens import vocabulary_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
PIECE_BYTES = 6
#: Longer words are scored in parts of this many bytes.
WORD_BYTES = 48
#: Texts are counted and identified in runs of this many bytes.
TEXT_BYTES = 1 << 20
#: Distinct words scored at once, so that a worker holds the sums of few long words.
WORDS_AT_ONCE = 4096
FIT_ROUNDS = 4
UNDETERMINED = "und"
#: A text fits a language if its log probability per byte is at most ``FIT_MARGIN`` below
#: what all but ``FIT_TAIL`` of the language's held-back texts reach.
FIT_TAIL, FIT_MARGIN = 0.05, 0.7


def vocabulary_pieces(path: str) -> list[bytes]:
    """All single bytes, and the vocabulary's pieces of 2 to ``PIECE_BYTES`` bytes
    in lower case without the mark for a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {model.id_to_piece(k).replace("▁", "").lower().encode() for k in range(model.get_piece_size())
             if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))}
    return [bytes([b]) for b in range(256)] + sorted(t for t in texts if 1 < len(t) <= PIECE_BYTES)


class Lattice:
    """Pieces at every place of some distinct words, aligned by word start."""

    def __init__(self, marks: Fingerprints, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray, ids: np.ndarray):
        """``marks`` are of the bytes that hold the words, ``keys`` the pieces' sorted hashes and ``ids`` their numbers."""
        self.order = np.argsort(-lengths, kind="stable")
        self.starts, self.lengths = starts[self.order], lengths[self.order]
        #: For each end (in bytes): how many words reach it, and (size, words, pieces) of what ends there.
        self.steps: list[tuple[int, list[tuple[int, np.ndarray, np.ndarray]]]] = []
        for end in range(1, int(self.lengths[0]) + 1 if len(lengths) else 1):
            reach = int(np.searchsorted(-self.lengths, -end, side="right"))
            found = []
            for size in range(1, min(end, PIECE_BYTES) + 1):
                at = self.starts[:reach] + end
                hashes = marks.of(at - size, at)
                place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                words = np.flatnonzero(keys[place] == hashes)
                found.append((size, words, ids[place[words]]))
            self.steps.append((reach, found))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Sums over all segmentations: (bytes covered, word, language)."""
        sums = np.zeros((len(self.steps) + 1, len(self.starts), chances.shape[1]))
        sums[0] = 1
        for end, (_, found) in enumerate(self.steps, 1):
            for size, words, pieces in found:
                sums[end, words] += sums[end - size, words] * chances[pieces]
        return sums

    def log_totals(self, chances: np.ndarray) -> np.ndarray:
        """Log probability of each word, in the order the words were given."""
        totals = np.empty((len(self.starts), chances.shape[1]))
        totals[self.order] = np.log(self.forward(chances)[self.lengths, np.arange(len(self.starts))])
        return totals

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, for words seen ``counts`` times.  Both
        arguments have a column for each model."""
        ahead = self.forward(chances)
        behind = np.zeros_like(ahead)
        behind[self.lengths, np.arange(len(self.starts))] = counts[self.order] / ahead[self.lengths, np.arange(len(self.starts))]
        used, amounts = [np.zeros(0, np.int64)], [np.zeros((0, chances.shape[1]))]
        for end in range(len(self.steps), 0, -1):
            for size, words, pieces in self.steps[end - 1][1]:
                flow = chances[pieces] * behind[end, words]
                used.append(pieces)
                amounts.append(ahead[end - size, words] * flow)
                behind[end - size, words] += flow
        place, amount = np.concatenate(used), np.concatenate(amounts)
        return np.stack([np.bincount(place, column, len(chances)) for column in amount.T], axis=1)


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, start and length of each distinct word part, which of
    them stands at each place, and the places before each text."""
    data, offsets = flat_text(column)
    words = Words(data, offsets)
    lengths = words.ends - words.starts
    starts, hashes, bounds = words.starts, words.hashes, words.bounds
    if len(lengths) and lengths.max() > WORD_BYTES:
        parts = -(-lengths // WORD_BYTES)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + WORD_BYTES * step
        ends = np.minimum(starts + WORD_BYTES, np.repeat(words.ends, parts))
        bounds, lengths = np.concatenate([[0], np.cumsum(parts)])[bounds], ends - starts
        hashes = Fingerprints(words.data).of(starts, ends)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return words.data, starts[first], lengths[first], which, bounds


def word_totals(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray, ids: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, ``WORDS_AT_ONCE`` words of similar length at once."""
    totals, marks = np.empty((len(starts), chances.shape[1])), Fingerprints(data)
    by_length = np.argsort(lengths, kind="stable")
    for k in range(0, len(by_length), WORDS_AT_ONCE):
        some = by_length[k : k + WORDS_AT_ONCE]
        totals[some] = Lattice(marks, starts[some], lengths[some], keys, ids).log_totals(chances)
    return totals


@dataclass
class LanguageModel:
    languages: list[str]
    keys: np.ndarray
    ids: np.ndarray
    chances: np.ndarray

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each text, all equally likely beforehand,
        and log probability per byte of each text in each language.  The latter leaves
        out words with digits, which are alike in all languages, if there are others."""
        data, starts, lengths, which, bounds = distinct_words(column)
        totals = word_totals(data, starts, lengths, self.keys, self.ids, self.chances)
        digits = np.concatenate([[0], np.cumsum((data >= ord("0")) & (data <= ord("9")))])
        plain = digits[starts + lengths] == digits[starts]

        def per_text(values: np.ndarray) -> np.ndarray:
            # One column at a time, as a row for each place in the texts takes much memory.
            sums, found = np.zeros(len(which) + 1), np.empty((len(bounds) - 1, values.shape[1]))
            for k, column in enumerate(values.T):
                np.cumsum(column[which], out=sums[1:])
                found[:, k] = sums[bounds[1:]] - sums[bounds[:-1]]
            return found

        sized = np.column_stack([totals, lengths])
        every, some = per_text(sized), per_text(sized * plain[:, None])
        chances = np.exp(every[:, :-1] - every[:, :-1].max(axis=1, keepdims=True))
        some = np.where(some[:, -1:] > 0, some, every)
        return chances / chances.sum(axis=1, keepdims=True), some[:, :-1] / np.maximum(some[:, -1:], 1)

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``lang_score`` and ``lang_fit`` to documents: the likeliest
        language, its probability among the known ones and the text's log probability
        per byte in it, or ``und``, 0 and 0 for null texts and texts without a letter.  Columns of those names are replaced; others and repeated
        rows stay as they are."""

        def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = np.array([*self.languages, UNDETERMINED], object)
            for batch in slices(batches, "text", TEXT_BYTES):
                lettered = np.array([any(map(str.isalpha, text or "")) for text in batch.column("text").to_pylist()], bool)
                best, scores, fits = np.full(len(lettered), len(self.languages)), np.zeros(len(lettered)), np.zeros(len(lettered))
                if self.languages and lettered.any():
                    found, per_byte = self.scores(batch.column("text"))
                    likeliest = found.argmax(axis=1)
                    best = np.where(lettered, likeliest, best)
                    scores = np.where(lettered, found.max(axis=1), 0)
                    fits = np.where(lettered, per_byte[np.arange(len(lettered)), likeliest], 0)
                batch = batch.append_column("lang_pred", pa.array(names[best], pa.string()))
                yield batch.append_column("lang_score", pa.array(scores, pa.float64())).append_column("lang_fit", pa.array(fits, pa.float64()))

        documents = documents.drop("lang_pred", "lang_score", "lang_fit")
        added = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()), StructField("lang_fit", DoubleType())]
        return documents.mapInArrow(identify, StructType([*documents.schema, *added]))


def _different_texts(documents: DataFrame, most: int | None = None) -> DataFrame:
    """Every different text of each non-null ``lang`` once, or at most ``most`` of them by hash."""
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.xxhash64("text").alias("hash"), "text")
    if most is not None:
        order = Window.partitionBy("lang").orderBy("hash")
        chosen = known.select("lang", "hash").distinct().withColumn("row", F.row_number().over(order)).where(F.col("row") <= most)
        known = known.join(chosen.drop("row"), ["lang", "hash"])
    return known.dropDuplicates(["lang", "hash"])


def _fit(texts: DataFrame, vocabulary: str, parts: list[Column]) -> list[LanguageModel]:
    """A model for each of ``parts``, the conditions for the texts it learns from.

    The words of all texts are counted once.  In each round of expectation maximisation
    the tasks add up the expected uses of pieces over their part of the distinct words;
    only those sums, a number for each piece and language, reach the driver."""
    pieces = vocabulary_pieces(vocabulary)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    keys = Fingerprints(data).of(ends - [len(p) for p in pieces], ends)
    ids = np.argsort(keys)
    keys = keys[ids]
    names = [f"seen_{k}" for k in range(len(parts))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            for language in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), language))
                data, starts, lengths, which, bounds = distinct_words(own.column("text"))
                ends = np.cumsum(lengths)
                text = data[np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())]
                offsets = np.concatenate([[0], ends]).astype(np.int64)
                words = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(text.tobytes())])
                seen = [np.bincount(which[np.repeat(own.column(name).to_numpy(zero_copy_only=False), np.diff(bounds))], minlength=len(lengths)) for name in names]
                columns = [pa.array([language] * len(lengths), pa.string()), words.cast(pa.binary()), *[pa.array(x, pa.int64()) for x in seen]]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", *names])

    flagged = texts.select("lang", "text", *[part.alias(name) for name, part in zip(names, parts, strict=True)])
    words = flagged.mapInArrow(count, ", ".join(["lang string", "word binary", *[f"{name} long" for name in names]]))
    counts = words.groupBy("lang", "word").agg(*[F.sum(name).alias(name) for name in names])
    counts = stored(counts.sortWithinPartitions("lang"), "language-words")
    totals = counts.groupBy("lang").agg(*[F.sum(name).alias(name) for name in names]).orderBy("lang").collect()
    languages = {row["lang"]: k for k, row in enumerate(totals)}
    chances = np.full((len(languages), len(pieces), len(parts)), 1 / len(pieces))

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), language))
                data, offsets = flat_bytes(own.column("word"))
                seen = np.stack([own.column(name).to_numpy() for name in names], axis=1)
                lattice = Lattice(Fingerprints(data), offsets[:-1], np.diff(offsets), keys, ids)
                found = lattice.expected(chances[languages[language]], seen)
                sums[language] = sums.get(language, 0) + found
        for language, found in sums.items():
            used = np.flatnonzero(found.any(axis=1))
            columns = [pa.array([language] * len(used), pa.string()), pa.array(used), *[pa.array(x) for x in found[used].T]]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "piece", *names])

    schema = ", ".join(["lang string", "piece long", *[f"{name} double" for name in names]])
    for _ in range(FIT_ROUNDS if languages else 0):
        found = counts.mapInArrow(uses, schema).groupBy("lang", "piece").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
        chances = np.full_like(chances, 0.1)
        rows = np.array([languages[x] for x in found["lang"].to_pylist()], np.int64)
        chances[rows, found["piece"].to_numpy()] += np.stack([found[name].to_numpy() for name in names], axis=1)
        chances /= chances.sum(axis=1, keepdims=True)
    models = []
    for k, name in enumerate(names):
        taught = [row["lang"] for row in totals if row[name]]
        models.append(LanguageModel(taught, keys, ids, np.ascontiguousarray(chances[[languages[x] for x in taught], :, k].T)))
    return models


def fit_languages(documents: DataFrame, vocabulary: str, sample_rows: int | None = None) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation on all different texts with a
    non-null ``lang``, or on at most ``sample_rows`` of each language, taken by hash of the text."""
    return _fit(_different_texts(documents, sample_rows), vocabulary, [F.lit(True)])[0]


def keep_taught(documents: DataFrame, vocabulary: str, min_score: float) -> DataFrame:
    """Documents in a language that the ones with a ``lang`` teach.

    The likeliest of the known languages is nearly certain for any longer text, in
    whatever language.  So a text must also be about as probable in it as texts of that
    language that a model has not seen: a fifth of all labelled texts, by checksum.  A
    language with no such text takes the lowest limit of the others."""
    held_back = F.crc32("text") % 5 == 0
    partial, whole = _fit(_different_texts(documents), vocabulary, [~held_back, F.lit(True)])
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL").where(held_back)
    unseen = partial.identify(known.select("lang", F.xxhash64("text").alias("hash"), "text")).where("lang_pred = lang")
    fits = unseen.select("lang", "hash", F.round("lang_fit", 3).alias("fit")).distinct().groupBy("lang", "fit").count()
    lowest = fits.groupBy("lang").agg(F.percentile("fit", F.lit(FIT_TAIL), F.col("count")).alias("fit")).collect()
    limits = {r["lang"]: r["fit"] - FIT_MARGIN for r in lowest}
    limit = F.lit(min(limits.values(), default=float("-inf")))
    for name, value in limits.items():
        limit = F.when(F.col("lang_pred") == name, value).otherwise(limit)
    found = whole.identify(documents)
    taught = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score) & (F.col("lang_fit") >= limit)
    return found.where(taught).select(documents.columns)


def run_language(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict the language of all documents; a quarter, by checksum of doc_id, is never learned from."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(documents.where(~held_out), vocabulary_path(tokenizer_dir, PIECE_VOCABULARY))
    found = model.identify(documents.select("doc_id", "text"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
