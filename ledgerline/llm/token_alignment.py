"""Alignment of the tokens that two tokenizers cut from the same text.

Both libraries report spans: characters of the text for one, bytes for the other.
They are exact except where a character is split over several tokens, which all carry
the span of the whole character; there the bytes that the tokens decode to place the
cuts.  Where tokens of both end together, the text falls apart into groups.

Neither tokenizer joins anything across a single blank between words, so each distinct
word is aligned once per worker, many at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.byte_bpe import BYTE_VOCABULARY
from ledgerline.llm.storage import stored
from ledgerline.llm.text import slices
from ledgerline.llm.tokens import byte_alphabet, vocabulary_path

PIECE_MODEL = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
CACHED_WORDS = 300_000
CACHED_LENGTH = 48

_BLANK = "▁"
#: A blank between two other white-space characters, where a cut would change the first tokenizer's tokens.
_BETWEEN_SPACES = re.compile(r"[^\S ] [^\S ]")
_SINGLE_BLANK = re.compile(r"(?<=\S) (?=\S)")


class Aligned(NamedTuple):
    """A stretch of text in both vocabularies."""

    #: Ids by group, such as ``12,7|30;5|9,9``: those of the first tokenizer, then the second's.
    groups: str
    #: For each group, the last ids of both as one 64-bit integer.
    links: bytes
    first_tokens: int
    second_tokens: int


class Aligner:
    """Aligns a byte-level BPE vocabulary with a sentencepiece model.

    The first reads the text with a blank before it, which the second adds by itself."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.first = Tokenizer.from_file(byte_vocabulary)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        with open(byte_vocabulary, encoding="utf-8") as file:
            rules = json.load(file)
        alphabet = byte_alphabet()
        special = {token["id"]: token["content"].encode() for token in rules["added_tokens"]}
        vocabulary = {number: bytes(alphabet[c] for c in token) for token, number in rules["model"]["vocab"].items() if number not in special}
        self.first_bytes = self._by_id(vocabulary | special)
        self.second = SentencePieceProcessor(model_file=piece_model)
        pieces = range(self.second.vocab_size())
        self.single = np.array([self.second.is_byte(k) for k in pieces])
        self.second_bytes = [
            bytes([int(self.second.id_to_piece(k)[3:5], 16)]) if self.single[k] else self.second.id_to_piece(k).replace(_BLANK, " ").encode() for k in pieces
        ]
        if any(" " in piece.decode().lstrip(" ") for piece, single in zip(self.second_bytes, self.single, strict=True) if not single):
            raise ValueError("the piece model joins words")
        self.first_sizes, self.second_sizes = (np.array(list(map(len, spelled))) for spelled in (self.first_bytes, self.second_bytes))
        self.cache: dict[str, Aligned | None] = {}

    @staticmethod
    def _by_id(spelling: dict[int, bytes]) -> list[bytes]:
        return [spelling.get(k, b"") for k in range(max(spelling) + 1)]

    @staticmethod
    def _refined(ends: np.ndarray, exact: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Byte ends of tokens: those reported where exact, others counted on from the last exact one."""
        reach = np.cumsum(sizes)
        last = np.maximum.accumulate(np.where(exact, np.arange(len(ends)), -1))
        return np.where(last < 0, reach, ends[last] + reach - reach[last])

    def _first_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.first.encode(text, add_special_tokens=False)
        ids = np.array(encoded.ids, np.int64)
        starts, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
        exact = np.append(starts[1:] >= ends[:-1], True)[: len(ids)]
        if not text.isascii():
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            width = 1 + (points >= 0x80) + (points >= 0x800).astype(np.int64) + (points >= 0x10000)
            ends = np.concatenate([[0], np.cumsum(width)])[ends]
        return ids, self._refined(ends, exact, self.first_sizes[ids])

    def _second_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        pieces = self.second.encode(text, return_type="proto").pieces
        ids, starts, ends = np.array([(p.id, p.begin, p.end) for p in pieces], np.int64).reshape(-1, 3).T
        # Only the last byte of a character spelled in bytes has the character's span.
        return ids, self._refined(ends + 1, ~self.single[ids] | (ends > starts), self.second_sizes[ids])

    def align(self, words: list[str]) -> list[Aligned | None]:
        """Align words that stand between single blanks; None where either side doesn't spell the word."""
        text = " ".join(words)
        data = f" {text}".encode()
        (a, a_ends), (b, b_ends) = self._first_ends(f" {text}"), self._second_ends(text)
        if any(b"".join(map(spelled.__getitem__, ids.tolist())) != data for spelled, ids in ((self.first_bytes, a), (self.second_bytes, b))):
            half = len(words) // 2
            return self.align(words[:half]) + self.align(words[half:]) if half else [None]
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = (a[a_last] << 32 | b[b_last]).tobytes()
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        a_stops, b_stops = [0, *(a_last + 1).tolist()], [0, *(b_last + 1).tolist()]
        groups = [
            f"{','.join(a_text[i:j])}|{','.join(b_text[k:m])}"
            for i, j, k, m in zip(a_stops, a_stops[1:], b_stops, b_stops[1:], strict=False)
        ]
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        stops = [0, *(np.searchsorted(a_ends[a_last], word_ends) + 1).tolist()]
        return [
            Aligned(";".join(groups[i:j]), links[8 * i : 8 * j], a_stops[j] - a_stops[i], b_stops[j] - b_stops[i])
            for i, j in zip(stops, stops[1:], strict=False)
        ]

    @staticmethod
    def words(text: str) -> list[str]:
        """Cut a text at blanks where both tokenizers always start a token."""
        words = text.split(" ")
        return _SINGLE_BLANK.split(text) if "" in words or _BETWEEN_SPACES.search(text) else words

    def texts(self, texts: list[str | None]) -> Iterator[Aligned | None]:
        """Align whole texts; None for null and empty ones and those that a side doesn't spell."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        cache, cut = self.cache, [self.words(text) if text else [] for text in texts]
        new = {word for words in cut for word in words if word not in cache}
        edged = {word for word in new if word[0].isspace() or word[-1].isspace()}
        plain = list(new - edged)
        if plain:
            cache.update(zip(plain, self.align(plain), strict=True))
        cache.update((word, self.align([word])[0]) for word in edged)
        for words in cut:
            parts = [cache[word] for word in words]
            if not parts or None in parts:
                yield None
            else:
                groups, links, first, second = zip(*parts, strict=True)
                yield Aligned(";".join(groups), b"".join(links), sum(first), sum(second))
        for word in new:
            if len(word) > CACHED_LENGTH:
                del cache[word]


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    """One aligner, with its cache, for each worker process."""
    return Aligner(byte_vocabulary, piece_model)


def _aligned(documents: DataFrame, byte_vocabulary: str, piece_model: str, columns: str, result: Callable[[list[Aligned | None]], list]) -> DataFrame:
    names = [column.split()[0] for column in columns.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_vocabulary, piece_model)
        for batch in slices(batches, "text", SLICE_BYTES):
            found = list(both.texts(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *result(found)], names=["doc_id", *names])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(align, f"doc_id {id_type}, {columns}")


def aligned_groups(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Each document's groups of tokens, as text such as ``12,7|30;5|9,9``.

    Columns doc_id and groups; empty for null and empty texts, and for texts that a
    vocabulary cannot spell, such as those with the piece model's own sign for blanks.
    Repeated rows stay; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _aligned(documents, byte_vocabulary, piece_model, "groups string", lambda found: [pa.array([x.groups if x else "" for x in found])])


def _document_links(found: list[Aligned | None]) -> list[pa.Array]:
    """Sizes and digest of each alignment, and its distinct links with their numbers."""
    links = [np.unique(np.frombuffer(x.links if x else b"", np.int64), return_counts=True) for x in found]
    starts = pa.array(np.concatenate([[0], np.cumsum([len(codes) for codes, _ in links])]), pa.int32())
    return [
        pa.array([x.first_tokens if x else 0 for x in found], pa.int64()),
        pa.array([x.second_tokens if x else 0 for x in found], pa.int64()),
        pa.array([len(x.links) // 8 if x else 0 for x in found], pa.int64()),
        pa.array([hashlib.sha256(x.groups.encode()).hexdigest() if x else "" for x in found]),
        *(pa.ListArray.from_arrays(starts, pa.array(np.concatenate(part).astype(kind))) for part, kind in zip(zip(*links, strict=True), (np.int64, np.int32), strict=True)),
    ]


def alignment_scores(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How far each document's tokens follow the links that are usual in all documents.

    A link is a pair of tokens, one of each tokenizer, that end at the same byte; its
    count is how often all documents hold it.  Columns: doc_id, n_a and n_b (tokens),
    n_groups, n_links, n_best (links whose count is the highest of their second token's),
    count_sum (over links) and groups_sha256 (of ``aligned_groups``, or empty).

    Linked tokens end in the same bytes, so the shorter one is an ending of the longer.
    The distinct links are thus fewer than twice the bytes of both vocabularies, however
    large the corpus, and their counts are sent to every executor.
    """
    columns = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, times array<int>"
    found = stored(_aligned(documents, byte_vocabulary, piece_model, columns, _document_links), "token-links")
    links = found.select(F.inline(F.arrays_zip("links", "times"))).groupBy("links").agg(F.sum("times").alias("count"))
    second = Window.partitionBy(F.col("links").bitwiseAND(0xFFFFFFFF))
    table = links.select("links", "count", (F.col("count") == F.max("count").over(second)).alias("best")).toArrow().sort_by("links")
    counted = documents.sparkSession.sparkContext.broadcast([column.to_numpy() for column in table.columns])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = counted.value
        for batch in batches:
            links, times = batch.column("links"), batch.column("times").flatten().to_numpy().astype(np.int64)
            sizes = np.diff(links.offsets.to_numpy())
            ends = np.concatenate([[0], np.cumsum(sizes)])
            places = np.searchsorted(codes, links.flatten().to_numpy())

            def sums(values: np.ndarray, ends: np.ndarray = ends) -> pa.Array:
                total = np.concatenate([[0], np.cumsum(values)])[ends]
                return pa.array(np.diff(total), pa.int64())

            scores = sums(times), sums(times * best[places]), sums(times * counts[places])
            sizes_and_id = [batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")]
            yield pa.RecordBatch.from_arrays(
                [*sizes_and_id, *scores, batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(
        score, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def run_token_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align every document's byte-level BPE tokens with its pieces."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return alignment_scores(documents, vocabulary_path(tokenizer_dir, BYTE_VOCABULARY), vocabulary_path(tokenizer_dir, PIECE_MODEL))
