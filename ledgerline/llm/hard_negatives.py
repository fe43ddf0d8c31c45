"""Hard negatives by an inverted multi-index with certified windows.

Vectors are cut into halves, each with its own codebook; a pair of codes names a cell.
No vector of a cell can score more with an anchor than the sum of two half bounds,
each from a code's centre and radius.  A heap visits an anchor's cells by falling
bounds.  The first few give scores to beat; the search then goes on until the bound of
the next cell is below all of them, so that no row left out could change the answer.
Vectors without structure leave most cells open, and then nearly all are visited.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

#: Rows that the codebooks are fitted on; all rows are indexed.
SAMPLE_ROWS = 20_000
#: Rows aimed at for each cell, rows in one block of a cell at most, and codes of a half at most.
CELL_ROWS, BLOCK_ROWS, MOST_CODES = 1024, 2048, 256
#: Cells that every anchor visits before there is a score to beat, and anchors sent to a cell together.
FIRST_CELLS, PACK_ROWS = 4, 512

LEAST, MOST = -(1 << 62), 1 << 62
_BLOCK = "cell int, ids binary, labels binary, vectors binary, left_reach double, right_reach double"
_VISIT = "cell int, anchor_ids binary, anchor_labels binary, anchor_vectors binary, lows binary, highs binary"
_FOUND = "anchor_id long, window int, vec_id long, score long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def fit_codes(points: np.ndarray, count: int, seed: int, steps: int = 12) -> np.ndarray:
    """Centres of ``count`` groups of points, found by k-means."""
    random = np.random.default_rng(seed)
    centres = points[random.choice(len(points), min(count, len(points)), replace=False)].astype(float)
    for _ in range(steps):
        nearest = nearest_codes(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def nearest_codes(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * (points @ centres.T), axis=1)


def by_falling_bound(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codes with the sum of their bounds, the greatest first.

    The heap holds one pair for each left code begun, so it stays small if the walk ends early."""
    lefts, rights = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    a, b = left[lefts].tolist(), right[rights].tolist()
    heap = [(-(a[0] + b[0]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(lefts[i]), int(rights[j])
        if j + 1 < len(b):
            heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, without rounding."""
    longest = [np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0)) for x in (a, b)]
    if longest[0] * longest[1] < 2**52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


class MultiIndex:
    """Blocks of labelled vectors by cell, with the codebooks and radii of both halves."""

    def __init__(self, rows: DataFrame, count: int):
        codes = int(np.clip(np.ceil(np.sqrt(count / CELL_ROWS)), 1, MOST_CODES))
        sample = _matrix(rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks())
        half = sample.shape[1] // 2
        self.half = half
        self.centres = [fit_codes(part, codes, seed) for seed, part in enumerate((sample[:, :half], sample[:, half:]))]
        self.blocks = stored(self._blocks(rows), "vector-cells")
        cells = self.blocks.groupBy("cell").agg(F.max("left_reach").alias("left"), F.max("right_reach").alias("right")).toPandas()
        self.width = len(self.centres[1])
        self.occupied = frozenset(cells["cell"].tolist())
        self.radii = [np.zeros(len(c)) for c in self.centres]
        np.maximum.at(self.radii[0], cells["cell"].to_numpy() // self.width, cells["left"].to_numpy())
        np.maximum.at(self.radii[1], cells["cell"].to_numpy() % self.width, cells["right"].to_numpy())

    def _blocks(self, rows: DataFrame) -> DataFrame:
        centres, half = self.centres, self.half

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    vectors = _matrix(batch.column("vector"))
                    parts = vectors[:, :half], vectors[:, half:]
                    nearest = [nearest_codes(x, c) for x, c in zip(parts, centres, strict=True)]
                    reach = [np.linalg.norm(x - c[n], axis=1) for x, c, n in zip(parts, centres, nearest, strict=True)]
                    cell = nearest[0] * len(centres[1]) + nearest[1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell.astype(np.int32)), *batch.columns, *map(pa.array, reach)],
                        names=["cell", *batch.schema.names, "left_reach", "right_reach"],
                    )

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                changes = np.flatnonzero(np.diff(batch.column("cell").to_numpy())) + 1
                cuts = np.unique(np.concatenate([np.arange(0, len(batch), BLOCK_ROWS), changes])).astype(int).tolist()
                for start, end in zip(cuts, [*cuts[1:], len(batch)], strict=False):
                    part = batch.slice(start, end - start)
                    yield pa.RecordBatch.from_pydict({
                        "cell": part.column("cell")[:1],
                        "ids": [part.column("vec_id").to_numpy().tobytes()],
                        "labels": [part.column("label").to_numpy().tobytes()],
                        "vectors": [_matrix(part.column("vector")).astype(np.int64).tobytes()],
                        "left_reach": [part.column("left_reach").to_numpy().max()],
                        "right_reach": [part.column("right_reach").to_numpy().max()],
                    })

        schema = "cell int, vec_id long, label long, vector array<double>, left_reach double, right_reach double"
        placed = rows.select("vec_id", "label", "vector").mapInArrow(place, schema)
        ordered = placed.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id")
        return ordered.mapInArrow(fill, _BLOCK)

    def visits(self, asked: DataFrame, first: int, last: int | None) -> DataFrame:
        """Send each anchor to its cells numbered ``first`` to ``last`` by falling
        bound, as far as one can hold a score within the anchor's windows."""
        centres, radii, half, width, occupied = self.centres, self.radii, self.half, self.width, self.occupied

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, len(whole), PACK_ROWS):
                    batch = whole.slice(start, PACK_ROWS)
                    ids, labels = (batch.column(name).to_numpy() for name in ("anchor_id", "label"))
                    vectors, lows, highs = (_matrix(batch.column(name)) for name in ("vector", "lows", "highs"))
                    parts = vectors[:, :half], vectors[:, half:]
                    # A little more than the exact bound, for rounding.
                    bounds = [
                        x @ c.T + np.linalg.norm(x, axis=1)[:, None] * (r + 1e-9 * (r + np.linalg.norm(c, axis=1)) + 1e-9)
                        for x, c, r in zip(parts, centres, radii, strict=True)
                    ]
                    guests = defaultdict(list)
                    for row, least in enumerate(lows.min(axis=1)):
                        walk = ((bound, cell) for bound, i, j in by_falling_bound(bounds[0][row], bounds[1][row]) if (cell := i * width + j) in occupied)
                        for number, (bound, cell) in enumerate(walk):
                            if bound < least or number == last:
                                break
                            if number >= first:
                                guests[cell].append(row)
                    for cell, rows in guests.items():
                        yield pa.RecordBatch.from_pydict({
                            "cell": pa.array([cell], pa.int32()),
                            "anchor_ids": [ids[rows].tobytes()],
                            "anchor_labels": [labels[rows].tobytes()],
                            "anchor_vectors": [vectors[rows].astype(np.int64).tobytes()],
                            "lows": [lows[rows].tobytes()],
                            "highs": [highs[rows].tobytes()],
                        })

        return asked.select("anchor_id", "label", "vector", "lows", "highs").mapInArrow(visit, _VISIT)

    def best(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows of the anchor's own label, or of all others, in each window of scores.

        ``asked`` has anchor_id, label, vector and equally many ``lows`` and ``highs``;
        every anchor has as many windows as the others, numbered from 1.  Returns
        anchor_id, window, vec_id, score and rank; ties go to the smaller id."""

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ids, labels, anchors, own = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels", "anchor_ids", "anchor_labels"))
                    lows, highs = (np.frombuffer(row[name], np.int64).reshape(len(anchors), -1) for name in ("lows", "highs"))
                    vectors, others = (np.frombuffer(row[name], np.int64) for name in ("anchor_vectors", "vectors"))
                    scores = exact_products(vectors.reshape(len(anchors), -1), others.reshape(len(ids), -1))
                    fits = (own[:, None] == labels) == same_label
                    fits &= (anchors[:, None] != ids) & (scores >= lows.min(axis=1)[:, None]) & (scores <= highs.max(axis=1)[:, None])
                    found = []
                    for i in np.flatnonzero(fits.any(axis=1)):
                        near = np.flatnonzero(fits[i])
                        near = near[np.lexsort((ids[near], -scores[i, near]))]
                        falling = -scores[i, near]
                        for window, (low, high) in enumerate(zip(lows[i], highs[i], strict=True), 1):
                            start = np.searchsorted(falling, -high)
                            some = near[start : min(start + k, np.searchsorted(falling, -low, side="right"))]
                            found.append((np.full(len(some), anchors[i]), np.full(len(some), window, np.int32), ids[some], scores[i, some]))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["anchor_id", "window", "vec_id", "score"])

        def search(some: DataFrame, first: int, last: int | None) -> DataFrame:
            return self.visits(some, first, last).join(self.blocks, "cell").mapInArrow(compare, _FOUND)

        def top(found: DataFrame) -> DataFrame:
            order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
            return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

        near = stored(top(search(asked, 0, FIRST_CELLS)), "scores-to-beat")
        # A window that is full already needs no score below its last one.
        full = near.where(F.col("rank") == k).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("least"))
        raised = F.transform("lows", lambda low, i: F.greatest(low, F.try_element_at("least", (i + 1).cast("int"))))
        rest = search(asked.join(full, "anchor_id", "left").withColumn("lows", raised), FIRST_CELLS, None)
        return top(near.drop("rank").union(rest))


def labelled_vectors(table: DataFrame, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """vec_id, label and vector, whose components are whole numbers: floor(scale * x).

    Left out are rows with a null id, label or vector, with null or non-finite
    components, with another length than the commonest, or with a length of 2**27 and
    more after scaling, whose scores might not fit a long.  Of rows that share an id the
    one with the least label and vector stays."""
    scaled = F.transform(F.col(vector_column).cast("array<double>"), lambda x: x * scale)
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("long").alias("label"), scaled.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**27))
    short = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < 2.0**54
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite & short)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x).cast("double")))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def hard_negatives(
    table: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's best ones of its own.

    ``anchors`` is a condition on ``vec_id``.  A score is the inner product of vectors
    in whole numbers, see ``labelled_vectors``; labels are integers.  An anchor's
    positives are its ``positives`` best other rows of the same label.  For each, the
    ``negatives`` best rows of other labels are returned whose score is between
    ``percent[0]`` and ``percent[1]`` percent of the positive's.  Ties go to the smaller id.

    Columns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Extra columns are ignored; an empty table gives an empty result.
    """
    rows = stored(labelled_vectors(table, id_column, label_column, vector_column, scale), "labelled-vectors")
    count = rows.count()
    if not count:
        return table.sparkSession.createDataFrame([], _RESULT)
    index = MultiIndex(rows, count)
    asked = rows.where(anchors).withColumnRenamed("vec_id", "anchor_id")

    def bounds(value: int) -> Column:
        return F.array(F.lit(value).cast("long"))

    own = stored(index.best(asked.select("*", bounds(LEAST).alias("lows"), bounds(MOST).alias("highs")), positives, True), "positives")
    windows = own.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    # Ranks without a positive, and positives below zero, leave no score between low and high.
    lows, highs = (
        F.expr(f"transform(sequence(1, {positives}), i -> if(try_element_at(scores, i) >= 0, ({whole}) div 100, {other}L))")
        for whole, other in ((f"scores[i] * {percent[0]} + 99", MOST), (f"scores[i] * {percent[1]}", LEAST))
    )
    others = index.best(asked.join(windows, "anchor_id").select("*", lows.alias("lows"), highs.alias("highs")), negatives, False)
    own = own.select("anchor_id", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return others.join(own, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
