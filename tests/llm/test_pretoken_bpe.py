"""The two-tier encoder against the ``tiktoken`` library.  All texts are made up for the tests."""

import hashlib
import random
from array import array

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import pretoken_bpe
from ledgerline.llm.text import flat_text
from ledgerline.llm.tokens import vocabulary_path

PATH = vocabulary_path(None, pretoken_bpe.MULTILINGUAL_RANKS)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [
    "a", "the", " ", "  ", "\n", "\t", "\xa0", " ", "　", "\x1c", "\x00", "é", "é", "ß", "１", "½", "日本", "🙂", "12", "THE", "_", "!!!",
    "'", "'s", "'S", "'re", "'r", "'ll", "'l", "<|endoftext|>", "x" * 40,
]


@pytest.fixture(scope="module")
def encoder():
    return pretoken_bpe.RankEncoder(PATH)


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def odd_texts() -> list[str | None]:
    chosen = random.Random(11)
    mixed = ["".join(chosen.choices(PARTS, k=chosen.randint(1, 12))) for _ in range(6000)]
    return [None, "", *mixed, "", "a" * 5000, "ab" * 3000, " " * 300, "é" * 3000, "'s", " ", None]


@pytest.mark.parametrize("window", [40, 1 << 20])
def test_ids_equal_the_library(encoder, library, monkeypatch, window):
    monkeypatch.setattr(pretoken_bpe, "WINDOW_BYTES", window)
    texts = odd_texts()
    ids, bounds = encoder.encode(*flat_text(pa.array(texts)))
    for text, found in zip(texts, np.split(ids, bounds[1:-1]), strict=True):
        assert found.tolist() == library.encode_ordinary(text or ""), ascii(text)
        assert encoder.decode(found) == (text or "").encode()


def test_perfect_hash_gives_each_key_a_slot_of_its_own(encoder):
    table, keys = encoder.whole, list(encoder.ranks)
    assert table.size == len(keys) == np.count_nonzero(table.lengths)
    lengths = np.array(list(map(len, keys)))
    data = np.frombuffer(b"".join(keys) + bytes(8), np.uint8)
    found, numbers = table.find(data, np.cumsum(lengths) - lengths, lengths)
    assert found.all() and numbers.tolist() == list(encoder.ranks.values())


def test_perfect_hash_knows_strangers():
    table = pretoken_bpe.PerfectHash({b"a": 7, b"ab": 8, b"abcdefghijk": 9})
    data = np.frombuffer(b"abcdefghijk" + bytes(8), np.uint8)
    starts, lengths = np.array([0, 0, 0, 1, 0, 0]), np.array([1, 2, 3, 1, 10, 11])
    found, numbers = table.find(data, starts, lengths)
    assert found.tolist() == [True, True, False, False, False, True]
    assert numbers[found].tolist() == [7, 8, 9]


def test_every_row_is_coded(spark, library):
    texts = [None, "", "The café's 12 robots won't stop.", "The café's 12 robots won't stop.", "zyxwv " * 2000]
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)] + [(None, "no id", "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(3)
    coded = {r.doc_id: r for r in pretoken_bpe.encode_and_decode(documents, PATH).collect()}
    digests = {r.doc_id: r for r in pretoken_bpe.coding_digests(documents, PATH).collect()}
    assert len(coded) == len(digests) == len(rows)
    for number, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        assert array("I", bytes(coded[number].ids)).tolist() == ids
        assert bytes(coded[number].decoded).decode() == (text or "")
        expected = (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert digests[number][1:] == expected
    assert pretoken_bpe.coding_digests(documents.where(F.lit(False)), PATH).count() == 0
