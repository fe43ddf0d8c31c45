"""Near-duplicate documents by similarity sketches, banding and exact checks.

Each document's set of word shingles gets a fixed-size sketch filled in rounds:
a round throws every element into a hashed bin, and a bin keeps the smallest
value of the earliest round that reached it.  Later rounds aim at single bins, so
every coordinate fills, and equal coordinates estimate the Jaccard similarity with the
concentration of sampling without repetition.  Documents that agree on a whole band of
coordinates are candidates; links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import stored
from ledgerline.llm.text import Words, flat_text, mix, slices

#: 30 bands of 5: a pair at similarity 0.8 shares none with a chance below 1 in 100,000.
BANDS, BAND_ROWS = 30, 5
_FRACTION = np.uint64((1 << 40) - 1)
#: Bytes of text sketched at once; the arrays take about 50 times as much memory.
SKETCHED_BYTES = 1 << 20
#: So many common shingles at most come last in the order of all, chosen from so many sets.
COMMON, COUNTED_SETS = 1 << 16, 4000
#: Sets ordered at once.
SETS_AT_ONCE = 500
#: Bits that tell the sets of unlike texts of up to about 2,000 words apart.
PARITY_BITS = 1024


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of a document's shingles of ``size`` words; of the whole
    sequence if it is shorter."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total + words[k : len(words) - size + 1 + k])
    return np.unique(total)


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Sketch of a non-empty set of hashes: (round, value) minima of ``size`` bins."""
    sketch = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * size):
        thrown = mix(elements + np.uint64((turn + 1) * 0xD1B54A32D192ED03 % 2**64))
        values = (np.uint64(turn) << np.uint64(40)) | (thrown & _FRACTION)
        if turn < size:
            np.minimum.at(sketch, ((thrown >> np.uint64(40)) % np.uint64(size)).astype(np.int64), values)
        else:
            sketch[turn - size] = min(sketch[turn - size], values.min())
        if sketch.max() != np.iinfo(np.uint64).max:
            break
    return sketch


def _long_lists(groups: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in groups])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(groups).astype(np.uint64).view(np.int64)))


def parity_bits(elements: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` bins, whether an odd number of elements falls into it, as 64-bit words.

    Shared elements cancel out, so two sets differ in at least as many elements as bits."""
    odd = np.bincount((mix(elements) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) % 2
    return np.packbits(odd.astype(bool)).view(np.uint64)


def shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Every document's set of shingle hashes: doc_id, shingles, and its ``parity`` bits."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SKETCHED_BYTES):
            words = Words(*flat_text(batch.column("text")))
            ends = zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)
            sets = [shingle_hashes(words.hashes[start:end], shingle_words) for start, end in ends]
            parity = _long_lists([parity_bits(found) for found in sets])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _long_lists(sets), parity], names=["doc_id", "shingles", "parity"])

    schema = "doc_id long, shingles array<long>, parity array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, schema)


def sketch_documents(documents: DataFrame, shingle_words: int, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Size and fingerprints of every document's shingle set, and its band keys."""
    seeds = mix(np.arange(1, bands + 1))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SKETCHED_BYTES):
            words = Words(*flat_text(batch.column("text")))
            sizes, keys, sums, mixed = [], [], [], []
            for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
                found = shingle_hashes(words.hashes[start:end], shingle_words)
                sizes.append(len(found))
                sums.append(np.sum(found, dtype=np.uint64))
                mixed.append(np.sum(mix(found), dtype=np.uint64))
                key = seeds[:0]
                if len(found):
                    key = seeds
                    for column in similarity_sketch(found, bands * rows).reshape(bands, rows).T:
                        key = mix(key + column)
                keys.append(key)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(mixed, np.uint64).view(np.int64)),
                    _long_lists(keys),
                ],
                names=["doc_id", "n_shingles", "sum", "mixed", "keys"],
            )

    schema = "doc_id long, n_shingles long, sum long, mixed long, keys array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and parity bits leave room for the similarity.

    This rules out nearly all unlike pairs, and no similar one, before any full set is moved."""
    brief = sets.select("doc_id", F.size("shingles").alias("size"), "parity")
    joined = pairs.join(brief.toDF("b", "b_size", "b_parity"), "b").join(brief.toDF("a", "a_size", "a_parity"), "a")
    apart = F.zip_with("a_parity", "b_parity", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(apart, F.lit(0), lambda total, bits: total + bits)
    # |x ^ y| = |x| + |y| - 2 * |x & y|, and |x & y| >= percent / (100 + percent) * (|x| + |y|).
    room = (100 + percent) * apart <= (100 - percent) * (F.col("a_size") + F.col("b_size"))
    return joined.where(room).select("a", "b").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    members = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = sets.join(members, "doc_id", "left_semi")
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    joined = pairs.join(second, "b").join(first, "a").withColumn("shared", shared)
    union = F.size("a_set") + F.size("b_set") - F.col("shared")
    return joined.where(100 * F.col("shared") >= percent * union).select("a", "b").distinct()


def common_shingles(sets: DataFrame) -> np.ndarray:
    """At most ``COMMON`` shingles that several sets hold, the most common one last.

    They are counted in about ``COUNTED_SETS`` sets.  The choice only orders shingles, so that
    fewer unlike sets meet; every order finds the same links."""
    every = sets.count() // COUNTED_SETS + 1
    keys = sets.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select(F.explode("shingles").alias("key"))
    rows = keys.groupBy("key").count().where("count > 1").orderBy(F.desc("count"), "key").limit(COMMON).collect()
    return np.array([r["key"] for r in reversed(rows)], np.int64)


def rare_shingle_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Buckets by shingle that every pair of similar sets shares.

    With shingles in one order for all sets, common ones last, the first one that two sets have
    in common leaves room for the overlap they need only if it stands early in both.  Each
    set so enters the buckets of its first shingles, with its ``size`` and its ``reach``: the
    size of the largest set it can be similar to if that shingle is the first in common.
    """
    common = common_shingles(sets)
    by_key = np.argsort(common)

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, SETS_AT_ONCE):
                some = batch.slice(row, SETS_AT_ONCE)
                sizes = pc.list_value_length(some.column("shingles")).to_numpy(zero_copy_only=False).astype(np.int64)
                keys = some.column("shingles").flatten().to_numpy(zero_copy_only=False)
                rank = np.zeros(len(keys), np.int64)
                if len(common):
                    place = by_key[np.minimum(np.searchsorted(common, keys, sorter=by_key), len(common) - 1)]
                    rank = np.where(common[place] == keys, place + 1, 0)
                rows = np.repeat(np.arange(len(sizes)), sizes)
                keys = keys[np.lexsort((keys, rank, rows))]
                size, left = sizes[rows], np.cumsum(sizes)[rows] - np.arange(len(rows))
                # |x & y| >= percent / (100 + percent) * (|x| + |y|), and at most ``left`` can be shared.
                reach = left * (100 + percent) // percent - size
                kept = np.flatnonzero(100 * reach >= percent * size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[kept]), some.column("doc_id").take(pa.array(rows[kept])), pa.array(size[kept]), pa.array(reach[kept])],
                    names=["key", "doc_id", "size", "reach"],
                )

    return sets.select("doc_id", "shingles").mapInArrow(early, "key long, doc_id long, size long, reach long")


def near_duplicate_links(documents: DataFrame, sketches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Components of the sketched documents under confirmed links: node, component.

    A bucket holds the documents with one band key.  First one member of each is
    compared with all others, which makes a group of near copies one component
    after comparing each copy with a few others.  Documents that still share a
    bucket with another component move to the buckets of their rare shingles, where
    unlike texts with much in common seldom meet.  There some members, chosen
    by hash, are compared with all they can be similar to in other components, and
    then leave, as nothing is left to find for them.  Their number grows each
    round, and rounds go on until no bucket joins two components.
    """
    spark = sketches.sparkSession
    buckets = sketches.select("doc_id", F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    buckets = buckets.join(shared.select("key"), "key").select("key", "doc_id", F.lit(0).cast("long").alias("size"), F.lit(2**62).alias("reach"))
    buckets = stored(buckets, "buckets")
    # Stored, so that Spark knows its size and moves no texts if it is small.
    ids = stored(buckets.select("doc_id").distinct(), "candidates")
    candidates = documents.join(ids, "doc_id", "left_semi")
    sets = stored(shingle_sets(candidates, shingle_words), "candidate-sets")
    links = None
    components = spark.createDataFrame([], "node long, component long")
    chosen = 1
    while True:
        # The component of a document without links is the document itself.
        placed = buckets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")
        )
        bounds = placed.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("least"), F.max("reach").alias("most")
        )
        open_buckets = placed.join(bounds.where("low < high"), "key").where("reach >= least AND size <= most")
        buckets = stored(open_buckets.select("key", "doc_id", "size", "reach", "component"), "buckets")
        if buckets.isEmpty():
            return components
        group = F.pmod(F.xxhash64("doc_id"), F.lit(chosen))
        leaders = buckets.groupBy("key", group.alias("group")).agg(F.min(F.struct("doc_id", "component", "size", "reach")).alias("leader"))
        leaders = leaders.select(
            "key",
            F.col("leader.doc_id").alias("a"),
            F.col("leader.component").alias("a_component"),
            F.col("leader.size").alias("a_size"),
            F.col("leader.reach").alias("a_reach"),
        )
        leaders = stored(leaders, "leaders")
        similar = (F.col("component") != F.col("a_component")) & (F.col("size") <= F.col("a_reach")) & (F.col("a_size") <= F.col("reach"))
        pairs = buckets.join(leaders, "key").where(similar).select("a", F.col("doc_id").alias("b")).distinct()
        # Stored, so that Spark knows their size and moves no sets if they are few.
        pairs = stored(_possible(pairs, sets, percent), "near-pairs")
        found = stored(_confirmed(pairs, sets, percent), "near-links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            components = stored(connected_components(links), "near-components")
        if chosen == 1:
            left = buckets.select("doc_id").distinct()
            buckets = stored(rare_shingle_buckets(sets.join(left, "doc_id", "left_semi"), percent), "rare-shingles")
        else:
            # All four columns, as rows that share a doc_id may have different sets.
            members = ["key", "doc_id", "size", "reach"]
            buckets = buckets.join(leaders.select("key", "a", "a_size", "a_reach").toDF(*members), members, "left_anti").drop("component")
        chosen *= 16


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of
    at least ``percent`` / 100, also through other documents.

    One row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id of the group) and kept (whether it is the row's own).  Texts that
    are null or have no words are alone.  Rows without a doc_id are kept and have no
    component unless equal to another document; rows that share a doc_id count as one document.
    """
    sketches = stored(sketch_documents(documents, shingle_words), "sketches")
    same = ["n_shingles", "sum", "mixed"]
    # Equal sets meet in one row before anything is compared.
    distinct = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    distinct = stored(distinct, "distinct-sets")
    firsts = sketches.join(distinct.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    components = near_duplicate_links(documents, firsts, shingle_words, percent)
    groups = distinct.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("group")
    )
    return (
        sketches.select("doc_id", *same)
        .join(groups, same, "left")
        .withColumn("component_id", F.coalesce("group", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4)
