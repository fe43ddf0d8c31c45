"""Hard negatives against a search of all pairs.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score double"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    kept = {}
    for number, vector, label, *_ in rows:
        if number is None or label is None or vector is None or len(vector) != 8:
            continue
        if any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        kept[number] = min(kept.get(number, (label, whole)), (label, whole))
    found = set()
    for anchor, (label, vector) in kept.items():
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), k, mark) for k, (mark, other) in kept.items() if k != anchor)
            for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
                near = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score]
                found |= {(anchor, positive, rank, k, -score, -other) for rank, (other, k, _) in enumerate(near[:negatives], 1)}
    return found


def vectors(count: int, seed: int, grouped: bool) -> list[tuple]:
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, 8)) * 2
    rows = []
    for k in range(count):
        group = int(random.integers(12))
        x = centres[group] + random.normal(size=8) * 0.3 if grouped else random.normal(size=8)
        rows.append((k, x.astype(np.float32).tolist(), group % 3 if random.random() < 0.8 else int(random.integers(3)), "x", 0.5))
    return rows


@pytest.mark.parametrize("grouped", [True, False])
def test_equals_all_pairs(spark, monkeypatch, grouped):
    monkeypatch.setattr(hn, "CELL_ROWS", 20)
    monkeypatch.setattr(hn, "BLOCK_ROWS", 16)
    rows = vectors(700, 1, grouped)
    same = rows[5][1]
    odd = [
        (None, same, 1), (1000, None, 1), (1001, same, None), (1002, [*same[:7], None], 1), (1003, [*same[:7], math.nan], 1),
        (1004, [math.inf, *same[1:]], 1), (1005, same[:3], 1), (1006, [], 1), (1007, [0.0] * 8, 1), (20, rows[20][1], rows[20][2]),
        *((2000 + k, same, k % 3) for k in range(120)),
    ]
    rows += [(*row, "x", 0.5) for row in odd]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0)
    result = list(map(tuple, found.collect()))
    expected = brute_force(rows, lambda k: k % 20 == 0)
    assert len(result) == len(set(result)) and set(result) == expected and len(expected) > 100


def test_structure_saves_visits(spark, monkeypatch):
    monkeypatch.setattr(hn, "CELL_ROWS", 20)
    rows = hn.labelled_vectors(spark.createDataFrame(vectors(700, 2, True), SCHEMA), "vec_id", "label", "embedding", 256).cache()
    index = hn.MultiIndex(rows, 700)
    asked = rows.where("vec_id = 3").select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    norm = sum(x * x for x in asked.first().vector)

    def visited(low):
        bounds = F.array(F.lit(low).cast("long"))
        return index.visits(asked.select("*", bounds.alias("lows"), bounds.alias("highs")), 0, None).count()

    assert 0 < visited(int(norm * 0.8)) < visited(hn.LEAST) == len(index.occupied)


def test_cells_come_by_falling_bound():
    random = np.random.default_rng(3)
    left, right = random.normal(size=7), random.normal(size=5)
    walked = list(hn.by_falling_bound(left, right))
    assert sorted((i, j) for _, i, j in walked) == [(i, j) for i in range(7) for j in range(5)]
    assert [b for b, *_ in walked] == sorted((x + y for x in left for y in right), reverse=True)


def test_long_products_are_exact():
    a = np.array([[94_906_267, 3], [1, 1]])
    assert hn.exact_products(a, a).tolist() == [[94_906_267**2 + 9, 94_906_270], [94_906_270, 2]]


def test_few_or_no_rows(spark):
    anchors = F.col("vec_id") % 2 == 0
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), anchors).count() == 0
    rows = [(k, [1.0, 0.0], k // 2, "x", 0.5) for k in range(4)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), anchors, percent=(50, 100)).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1, 2, 65536, 65536), (0, 1, 2, 3, 65536, 65536), (2, 3, 1, 0, 65536, 65536), (2, 3, 2, 1, 65536, 65536)}
