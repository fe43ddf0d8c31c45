"""Nearest neighbours by inner product along shifted Hilbert curves.

Vectors are projected to a few dimensions and sorted along several Hilbert
curves, each with its own projection and shift, so that near vectors mostly
stand near each other on one of them.  A query first meets the vectors in the blocks
around its place on each curve.  Its k-th best score then bounds the rest: a block whose
centre and radius cannot beat it is passed over, and any other is searched too, so
the answer is exact also where vectors have no structure to sort by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

CURVES, AXES, BITS = 2, 6, 10
BLOCK_ROWS = 2048
_BLOCK = "curve int, part int, place int, ids binary, vectors binary, query_ids binary, query_vectors binary"
_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of integer cells, one row each.

    From the highest bit down, the cell's octant decides how the lower bits are
    mirrored or swapped; the Gray code of the octants is then read off."""
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(axes):
            upper = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swapped)
            x[axis] ^= swapped
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            keys = keys << 1 | (x[axis] >> bit & 1)
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors as doubles, without vectors that are null or zero, hold
    null or non-finite components, or differ from the commonest length."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors in blocks along each curve, numbered by ``position``, and apart
    from them the block's queries, which have ``asked`` set."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("vector"))
            for curve in range(CURVES if len(batch) else 0):
                random = np.random.default_rng(curve)
                axes = min(AXES, matrix.shape[1])
                base, _ = np.linalg.qr(random.normal(size=(matrix.shape[1], axes)))
                unit = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                spread = np.clip(unit @ base * matrix.shape[1] ** 0.5 / 8 + 0.5, 0, 1)
                cells = (spread + random.random(axes)) / 2 * (2**BITS - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(batch), curve, np.int32)), pa.array(hilbert_keys(cells)), *batch.columns],
                    names=["curve", "key", *batch.schema.names],
                )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            curves = batch.column("curve").to_numpy()
            cuts = np.union1d(np.arange(0, len(batch), BLOCK_ROWS), np.flatnonzero(np.diff(curves)) + 1).astype(int)
            for start, end in zip(cuts, [*cuts[1:], len(batch)], strict=True):
                rows = batch.slice(start, end - start)
                if len(rows):
                    asked = rows.filter(rows.column("asked"))
                    yield pa.RecordBatch.from_pydict({
                        "curve": rows.column("curve")[:1],
                        "part": pa.array([rows.column("part")[0].as_py()], pa.int32()),
                        "place": pa.array([number], pa.int32()),
                        "ids": [rows.column("vec_id").to_numpy().tobytes()],
                        "vectors": [_matrix(rows.column("vector")).tobytes()],
                        "query_ids": [asked.column("vec_id").to_numpy().tobytes()],
                        "query_vectors": [_matrix(asked.column("vector")).tobytes()],
                    })
                    number += 1

    placed = vectors.mapInArrow(place, "curve int, key long, vec_id long, vector array<double>, asked boolean")
    ordered = placed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    blocks = stored(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(fill, _BLOCK), "vector-blocks")
    positions = blocks.select(
        "curve", "part", "place", F.row_number().over(Window.partitionBy("curve").orderBy("part", "place")).alias("position")
    )
    return blocks.join(positions, ["curve", "part", "place"])


def _nearest(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best of ``others`` for each query that score at least ``least``.

    A matrix product selects; scores are then summed pair by pair, so equal
    vectors score exactly alike and ties go to the smaller id."""
    rough = queries @ vectors.T
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    rough[ids[:, None] == others[None, :]] = -np.inf
    if len(others) > k:
        least = np.maximum(least, np.partition(rough, len(others) - k, axis=1)[:, len(others) - k])
    found: list[tuple[np.ndarray, ...]] = []
    for row in np.flatnonzero((rough >= (least - slack)[:, None]).any(axis=1)):
        near = np.flatnonzero((rough[row] >= least[row] - slack[row]) & (others != ids[row]))
        scores = (vectors[near] * queries[row]).sum(axis=1)
        best = np.lexsort((others[near], -scores))[:k]
        found.append((np.full(len(best), ids[row]), others[near][best], scores[best]))
    columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    table: DataFrame, queries: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that meets ``queries``.

    Columns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id, and a row is no neighbour of itself.  ``queries`` is a condition on
    ``vec_id``.  Unusable vectors take no part; of repeated ids each vector counts, but
    not for its own id.  An empty table gives an empty result.
    """
    vectors = usable_vectors(table, id_column, vector_column).withColumn("asked", F.coalesce(queries, F.lit(False)))
    blocks = stored(_blocks(vectors), "numbered-blocks")
    asked = vectors.where("asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, others = (np.frombuffer(row[name], np.int64) for name in ("query_ids", "ids"))
                mine, theirs = (np.frombuffer(row[name]).reshape(len(x), -1) for name, x in (("query_vectors", ids), ("vectors", others)))
                least = np.frombuffer(row["least"]) if "least" in row else np.full(len(ids), -np.inf)
                if "least" in row:
                    centre = theirs.mean(axis=0)
                    radius = np.linalg.norm(theirs - centre, axis=1).max()
                    within = mine @ centre + np.linalg.norm(mine, axis=1) * radius * (1 + 1e-9) >= least
                    ids, mine, least = ids[within], mine[within], least[within]
                if len(ids):
                    yield _nearest(ids, mine, others, theirs, least, k)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                yield pa.RecordBatch.from_pydict({
                    "query_ids": [part.column("vec_id").to_numpy().tobytes()],
                    "query_vectors": [_matrix(part.column("vector")).tobytes()],
                    "least": [part.column("least").to_numpy().tobytes()],
                })

    # Around each query's own place: the block it stands in and the next ones.
    homes = blocks.select("curve", "position", "ids", "vectors")
    next_to = F.explode(F.array(F.col("position") - 1, F.col("position"), F.col("position") + 1))
    around = blocks.where("length(query_ids) > 0").select("curve", next_to.alias("position"), "query_ids", "query_vectors")
    near = _best(around.join(homes, ["curve", "position"]).mapInArrow(search, _FOUND), k)
    near = stored(near, "near-vectors")

    # Everything that the k-th best score so far does not rule out.
    bounds = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    open_queries = asked.join(bounds, "vec_id", "left").fillna(float("-inf"), ["least"])
    some = open_queries.select("vec_id", "vector", "least").repartition(max(1, -(-asked.count() // BLOCK_ROWS)))
    query_blocks = stored(some.mapInArrow(pack, "query_ids binary, query_vectors binary, least binary"), "query-blocks")
    query_blocks = query_blocks.withColumn("block", F.row_number().over(Window.orderBy(F.xxhash64("query_ids"))))
    every = homes.where("curve = 0").withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(max(1, query_blocks.count())))))
    rest = every.join(query_blocks, "block").mapInArrow(search, _FOUND)
    return _best(near.drop("rank").union(rest), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
