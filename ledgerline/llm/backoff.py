"""Katz backoff language model over words, counted and applied across the corpus.

A word has its Good-Turing discounted pair probability if it was seen after the
word before it, and otherwise its own discounted probability times the weight that
makes the distribution sum to one.  Any unseen word is one class with the mass that
discounting leaves.

All pairs of words are counted.  Counts of frequent words and of pairs of the most
frequent ones fit in a table of a fixed size that every task holds.  All other pairs
are rows of a table partitioned by their rare word, or by the pair if both words are
frequent.  No such word or pair is common, so none makes a partition large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text import Words, flat_text, mix, slices

FREQUENT, PAIRED = 1 << 16, 1 << 11
SAMPLE_ROWS = 4000
#: Counts up to this one are discounted.
DISCOUNTED = 5


def frequent_words(documents: DataFrame) -> np.ndarray:
    """Hashes of at most ``FREQUENT`` words, most frequent first, of a sample of
    texts.  The choice sets which words are counted where, never their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, counts = np.unique(Words(*flat_text(batch.column("text"))).hashes, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts})

    # By doc_id too, so that copies of one text do not stand together and fill the sample.
    sample = documents.where(F.col("text") != "").orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_ROWS).select("text")
    counts = sample.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.array([r["word"] for r in rows], np.int64).view(np.uint64)


class Frequent:
    """Numbers words: 0 for the end of a text, then frequent words, -1 for others."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.sorted = words[self.order]

    def tokens(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and hash of every token, each text's end included, and the
        tokens before each text."""
        words = Words(*flat_text(column))
        numbers = np.full(len(words.hashes), -1)
        if len(self.sorted):
            place = np.minimum(np.searchsorted(self.sorted, words.hashes), len(self.sorted) - 1)
            numbers = np.where(self.sorted[place] == words.hashes, self.order[place] + 1, -1)
        ends = words.bounds[1:]
        return np.insert(numbers, ends, 0), np.insert(words.hashes, ends, 0), words.bounds + np.arange(len(words.bounds))


def _before(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each one; a text starts after an end."""
    before = np.roll(numbers, 1)
    before[bounds[:-1]] = 0
    return before


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing factors for the counts 0 to ``DISCOUNTED``, by the numbers of
    items seen once, twice and so on (from index 1 to ``DISCOUNTED`` + 1).  Where
    there are too few items to tell, nothing is discounted."""
    factors = np.ones(DISCOUNTED + 1)
    n = of_counts.astype(float)
    if n[1] > 0:
        common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            if n[r] > 0 and common < 1:
                factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
                factors[r] = factor if 0 < factor <= 1 else 1
    return factors


def _count_frequent(texts: DataFrame, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """Counts of frequent words and of pairs of the most frequent ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        singles = np.zeros(FREQUENT + 1, np.int64)
        for batch in slices(batches, "text"):
            numbers, _, bounds = frequent.tokens(batch.column("text"))
            singles += np.bincount(numbers[numbers >= 0], minlength=len(singles))
            before = _before(numbers, bounds)
            paired = (numbers >= 0) & (before >= 0) & (numbers < PAIRED) & (before < PAIRED)
            found, times = np.unique(before[paired] * PAIRED + numbers[paired], return_counts=True)
            keys, where = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, times]), len(keys)).astype(np.int64)
        there = np.flatnonzero(singles)
        yield pa.RecordBatch.from_pydict({"key": np.concatenate([keys, -1 - there]), "n": np.concatenate([counts, singles[there]])})

    # At most FREQUENT + PAIRED ** 2 rows, whatever the corpus.
    table = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    keys, counts = table["key"].to_numpy(), table["n"].to_numpy()
    singles, pairs = np.zeros(FREQUENT + 1, np.int64), np.zeros(PAIRED * PAIRED, np.int32)
    singles[-1 - keys[keys < 0]] = counts[keys < 0]
    pairs[keys[keys >= 0]] = counts[keys >= 0]
    return singles, pairs.reshape(PAIRED, PAIRED)


def _other_pairs(documents: DataFrame, frequent: Frequent, singles: np.ndarray) -> DataFrame:
    """Pairs that are not in the table of the most frequent words, once per text.

    ``before`` is the first word: its number, or a negative hash if it is rare.  ``rare``
    tells whether the second one is.  ``n`` is the pair's count in the text, ``learned``
    the same for training texts and else 0, ``c_pair`` and ``c_word`` are the counts of
    the pair and of its second word in all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            numbers, hashes, bounds = frequent.tokens(batch.column("text"))
            words = np.where(numbers < 0, hashes.view(np.int64) | np.iinfo(np.int64).min, numbers)
            before = _before(words, bounds)
            other = np.flatnonzero((words < 0) | (before < 0) | (words >= PAIRED) | (before >= PAIRED))
            rows = np.searchsorted(bounds, other, side="right") - 1
            keys = mix(mix(before[other].view(np.uint64)) + words[other].view(np.uint64)) + mix(rows)
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            rows = pa.array(rows[first])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(before[other[first]]),
                    pa.array(words[other[first]]),
                    batch.column("doc_id").take(rows),
                    pa.array(times.astype(np.int32)),
                    batch.column("training").take(rows),
                ],
                names=["before", "word", "doc_id", "n", "training"],
            )

    pairs = documents.mapInArrow(count, "before long, word long, doc_id long, n int, training boolean")
    before, word, key = F.col("before"), F.col("word"), F.col("key")
    pairs = pairs.withColumn("key", F.when(word < 0, word).when(before < 0, before).otherwise(before * (FREQUENT + 1) + word))
    learned = F.when(F.col("training"), F.col("n")).otherwise(0)
    pairs = pairs.withColumn("c_rare", F.sum(F.when(word == key, learned).otherwise(0)).over(Window.partitionBy("key")))
    pairs = pairs.withColumn("c_pair", F.sum(learned).over(Window.partitionBy("key", "before", "word")))
    counts = documents.sparkSession.createDataFrame(pa.table({"word": np.arange(len(singles)), "c": singles}))
    return pairs.join(F.broadcast(counts), "word", "left").select(
        "before", (word < 0).alias("rare"), "doc_id", "n", learned.alias("learned"), "c_pair", F.coalesce("c", "c_rare").alias("c_word")
    )


def _discounted(count: Column, factors: np.ndarray) -> Column:
    """A count times its Good-Turing factor."""
    value = count.cast("double")
    for r in range(1, DISCOUNTED + 1):
        value = F.when(count == r, float(factors[r] * r)).otherwise(value)
    return value


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Score every text with a model of the texts that meet ``training``.

    One row per doc_id: n_tokens (words and the end), n_known (tokens seen in
    training), train_tokens, base_score (add-one unigrams) and score, the log10
    probability of the text.  Null and empty texts hold just their end.  Rows that
    share a doc_id, or have none, are scored together as parts of one document.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    frequent = Frequent(frequent_words(texts.where("training")))
    singles, pairs = _count_frequent(texts.where("training").select("text"), frequent)
    others = stored(_other_pairs(texts, frequent, singles), "word-pairs")

    # Each pair's (or word's) rows have shares that add up to one.
    n, learned, c_pair, c_word = F.col("n"), F.col("learned"), F.col("c_pair"), F.col("c_word")
    share = F.when(learned > 0, learned / c_pair).otherwise(0.0)
    word_share = F.when(F.col("rare") & (learned > 0), learned / c_word).otherwise(0.0)

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).alias(name)

    seen_times = range(1, DISCOUNTED + 2)
    sums = others.agg(
        *(total(F.when(c_pair == r, share), f"p{r}") for r in seen_times),
        *(total(F.when(c_word == r, word_share), f"w{r}") for r in seen_times),
        total(word_share, "words"),
        total(F.when(F.col("rare"), learned), "tokens"),
    ).first()
    of_words = np.bincount(np.minimum(singles, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    of_pairs = np.bincount(np.minimum(pairs, DISCOUNTED + 2).ravel(), minlength=DISCOUNTED + 3)
    for r in seen_times:
        of_words[r] += round(sums[f"w{r}"])
        of_pairs[r] += round(sums[f"p{r}"])
    known = int((singles > 0).sum()) + round(sums["words"])
    tokens = int(singles.sum()) + int(sums["tokens"])
    factors, pair_factors = discounts(of_words), discounts(of_pairs)
    kept = tokens - sum((1 - factors[r]) * r * int(of_words[r]) for r in range(1, DISCOUNTED + 1))
    # If nothing was discounted, one token's worth is set aside for unseen words.
    whole = tokens if kept < tokens else tokens + 1
    unseen = float((whole - kept) / whole)
    chances = np.where(singles <= DISCOUNTED, factors[np.minimum(singles, DISCOUNTED)], 1) * singles / whole

    # What the words seen after a word take of its pair probabilities and of their own.
    chance = F.when(c_word > 0, _discounted(c_word, factors) / whole).otherwise(unseen)
    taken, covered = share * _discounted(c_pair, pair_factors), share * chance
    after = others.where("before >= 0").groupBy("before").agg(F.sum(taken).alias("taken"), F.sum(covered).alias("covered")).toArrow()
    all_taken, all_covered = np.zeros(len(singles)), np.zeros(len(singles))  # at most FREQUENT rows came
    all_taken[after["before"].to_numpy()] = after["taken"].to_numpy()
    all_covered[after["before"].to_numpy()] = after["covered"].to_numpy()
    reduced = np.where(pairs <= DISCOUNTED, pair_factors[np.minimum(pairs, DISCOUNTED)], 1) * pairs
    all_taken[:PAIRED] += reduced.sum(axis=1)
    all_covered[:PAIRED] += (pairs > 0) @ chances[:PAIRED]
    # One more than was seen keeps some mass for other words after every word.
    weights = np.log10((1 - all_taken / (singles + 1)) / np.maximum(1 - all_covered, 1e-12))
    with np.errstate(divide="ignore"):
        pair_logs = np.where(pairs > 0, np.log10(reduced / (singles[:PAIRED, None] + 1)), np.nan).astype(np.float32)
        single_logs = np.log10(np.where(singles > 0, chances, unseen))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.log10(singles + 1)
        for batch in slices(batches, "text"):
            numbers, _, bounds = frequent.tokens(batch.column("text"))
            before = _before(numbers, bounds)
            common, logs = numbers >= 0, np.zeros(len(numbers))
            paired = np.flatnonzero(common & (before >= 0) & (numbers < PAIRED) & (before < PAIRED))
            first, second = before[paired], numbers[paired]
            found = pair_logs[first, second]
            logs[paired] = np.where(np.isnan(found), weights[first] + single_logs[second], found)
            sums = [
                np.add.reduceat(values, bounds[:-1]) if len(batch) else values  # every text has its end
                for values in (np.ones(len(numbers), np.int64), (common & (singles[numbers] > 0)).astype(np.int64),
                               np.where(common, base[numbers], 0), logs)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums)], names=["doc_id", "n_tokens", "known", "base", "logs"])

    own = texts.mapInArrow(score, "doc_id long, n_tokens long, known long, base double, logs double")
    table = pa.table({"before": np.arange(len(singles)), "c_before": singles, "weight": weights})
    after_frequent = others.where("before >= 0").join(F.broadcast(documents.sparkSession.createDataFrame(table)), "before")
    same = Window.partitionBy("before")
    after_rare = others.where("before < 0").withColumns(
        {"c_before": F.sum(learned).over(same), "taken": F.sum(taken).over(same), "covered": F.sum(covered).over(same)}
    )
    weight = F.log10((1 - F.col("taken") / (F.col("c_before") + 1)) / F.greatest(1 - F.col("covered"), F.lit(1e-12)))
    after_rare = after_rare.withColumn("weight", weight).select(after_frequent.columns)
    logs = F.when(c_pair > 0, F.log10(_discounted(c_pair, pair_factors) / (F.col("c_before") + 1))).otherwise(F.col("weight") + F.log10(chance))
    rest = after_frequent.unionByName(after_rare).select(
        "doc_id",
        F.lit(0).cast("long").alias("n_tokens"),
        F.when(F.col("rare") & (c_word > 0), n).otherwise(0).cast("long").alias("known"),
        F.when(F.col("rare"), n * F.log10(c_word + 1)).otherwise(0.0).alias("base"),
        (n * logs).alias("logs"),
    )
    summed = own.unionByName(rest).groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in ("n_tokens", "known", "base", "logs")))
    return summed.select(
        "doc_id",
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + known + 1))).alias("base_score"),
        F.col("logs").alias("score"),
    )


def run_backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a seventh, by checksum of doc_id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
