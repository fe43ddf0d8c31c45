"""Aligned tokens against a plain version.  All texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import token_alignment as ta
from ledgerline.llm.tokens import vocabulary_path

PATHS = vocabulary_path(None, ta.BYTE_VOCABULARY), vocabulary_path(None, ta.PIECE_MODEL)
PARTS = [
    "a", "the", "word", "hello", " ", " ", " ", "  ", "\n", "\t", "\xa0", " ", "　", "\x1c", "é", "é", "'s", "ß", "１", "½", "日本", "🙂", "𓀀", "﷽", "▁",
    "<|endoftext|>", "</s>", "!!!", "THE", "12", "x" * 40,
]


@pytest.fixture(scope="module")
def aligner():
    return ta.Aligner(*PATHS)


def plain_groups(aligner, text):
    """Groups as lists of ids, from the bytes of all tokens."""
    if not text:
        return []
    sides = [(aligner.first.encode(f" {text}", add_special_tokens=False).ids, aligner.first_bytes), (aligner.second.encode(text), aligner.second_bytes)]
    if any(b"".join(spelled[k] for k in ids) != f" {text}".encode() for ids, spelled in sides):
        return []
    ends = [list(accumulate(len(spelled[k]) for k in ids)) for ids, spelled in sides]
    groups, done = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stops = [side.index(end) + 1 for side in ends]
        groups.append([ids[i:j] for (ids, _), i, j in zip(sides, done, stops, strict=True)])
        done = stops
    return groups


def spelled_out(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def odd_texts():
    chosen = random.Random(13)
    return ["".join(chosen.choices(PARTS, k=chosen.randint(1, 12))) for _ in range(5000)] + [None, "", " ", " " * 300, "a" * 500, "𓀀" * 30]


@pytest.mark.parametrize("together", [1, 400])
def test_groups_equal_the_plain_version(aligner, together):
    texts = odd_texts()[-700 * together :]
    for start in range(0, len(texts), together):
        some = texts[start : start + together]
        for text, found in zip(some, aligner.texts(some), strict=True):
            groups = plain_groups(aligner, text)
            assert (found.groups if found else "") == spelled_out(groups), ascii(text)
            if found:
                assert (found.first_tokens, found.second_tokens) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))


def test_scores_equal_the_plain_version(spark, aligner):
    texts = [None, "", "a▁b", "The same words.", "The same words.", "the words, the same\n\nwords " * 50, *odd_texts()[:300]]
    rows = [(k, text, "x", 2) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int").repartition(4)
    groups = [plain_groups(aligner, text) for text in texts]
    links = [[(a[-1], b[-1]) for a, b in some] for some in groups]
    counts, best = Counter(link for some in links for link in some), defaultdict(int)
    for (_, second), count in counts.items():
        best[second] = max(best[second], count)
    found = {r.doc_id: r for r in ta.alignment_scores(documents, *PATHS).collect()}
    assert len(found) == len(texts)
    for number, (some, pairs) in enumerate(zip(groups, links, strict=True)):
        sizes = [sum(len(group[side]) for group in some) for side in (0, 1)]
        scores = [sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs)]
        digest = hashlib.sha256(spelled_out(some).encode()).hexdigest() if some else ""
        assert tuple(found[number]) == (number, *sizes, len(some), len(pairs), *scores, digest)
    assert {r.doc_id: r.groups for r in ta.aligned_groups(documents, *PATHS).collect()} == dict(enumerate(map(spelled_out, groups)))


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert ta.alignment_scores(documents.where(F.lit(True)), *PATHS).count() == 0
