"""Byte-level BPE in two tiers: whole pre-tokens by perfect hash, the rest by merging.

A rank file lists the tokens of a vocabulary by merge order.  Texts are cut into
pre-tokens, which are encoded apart from each other.  A minimal perfect hash finds
those that are tokens themselves, many at once; each other one is merged from its
bytes, which form a linked list with a heap of the pairs that may be joined next.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.text import flat_text, mix, slices
from ledgerline.llm.tokens import vocabulary_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text whose pre-tokens are looked up at once.
WINDOW_BYTES = 1 << 20
CACHED_PIECES = 500_000
CACHED_LENGTH = 48

OTHER, LETTER, NUMBER, SPACE = range(4)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Masks that keep the first 0 to 8 bytes of a little-endian word.
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point, by the Unicode tables of the ``tiktoken`` library."""
    kinds = np.zeros(0x110000, np.uint8)
    points = np.delete(np.arange(0x110000, dtype="<u4"), np.arange(0xD800, 0xE000))
    text = points.tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(matcher.encode_ordinary(text)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return kinds


def pretoken_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of UTF-8 texts start; ``edges`` are the starts of the texts.

    A pre-token is a run of letters, of numbers or of other signs with the blank
    before it, the rest of the white space before such a run, or one of the endings
    's 't 're 've 'm 'll 'd where no blank stands before it."""
    n = len(data)
    classes = character_classes()
    kind = classes[:256][data]
    wide = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[wide] >= 0xE0) + (data[wide] >= 0xF0)
    points = (data[wide] & (0x7F >> size)).astype(np.int64)
    for k in (1, 2, 3):
        points[size > k] = points[size > k] << 6 | data[wide[size > k] + k] & 0x3F
    for k in range(4):
        kind[wide[size > k] + k] = classes[points[size > k]]
    first = np.ones(n + 1, bool)
    first[1:n] = kind[1:] != kind[:-1]
    text_start = np.zeros(n + 1, bool)
    text_start[edges] = True
    first |= text_start
    runs = np.flatnonzero(first[:n])
    starts = first.copy()

    # The last white space before a run: a blank joins the run, another character stands alone.
    after_space = runs[(runs > 0) & ~text_start[runs]]
    after_space = after_space[kind[after_space - 1] == SPACE]
    last = after_space - 1
    while (inner := (data[last] & 0xC0) == 0x80).any():
        last = last - inner
    starts[last] = True
    starts[after_space[data[last] == 0x20]] = False

    # Endings after an apostrophe that a letter, a number or the start of a text precedes.
    quote = runs[data[runs] == 0x27]
    quote = quote[text_start[quote] | (data[quote - 1] != 0x20)]
    ends = np.concatenate([data, np.zeros(2, np.uint8)])
    text_start[n] = True
    one, two = ends[quote + 1], ends[quote + 2]
    whole = ~text_start[np.minimum(quote + 1, n)]
    short = whole & np.isin(one, np.frombuffer(b"stmd", np.uint8))
    pair = one.astype(np.uint16) << 8 | two
    long = whole & ~text_start[np.minimum(quote + 2, n)] & np.isin(pair, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")])
    starts[quote[short | long] + 1] = False
    starts[quote[short] + 2] = True
    starts[quote[long] + 3] = True
    return np.flatnonzero(starts[:n])


class PerfectHash:
    """A minimal perfect hash from byte strings to their numbers.

    Each string has a slot of its own among as many slots as strings: a first hash
    picks a bucket, whose displacement turns the second hash into the slot."""

    _STRAIGHT = np.uint64(1 << 63)

    def __init__(self, numbers: dict[bytes, int]):
        keys = list(numbers)
        self.size = len(keys)
        self.longest = max(map(len, keys))
        width = -(-self.longest // 8)
        lengths = np.array(list(map(len, keys)))
        data = np.frombuffer(b"".join(keys) + bytes(8), np.uint8)
        starts = np.cumsum(lengths) - lengths
        words = self._words(data)
        hashes = self._hashes(words, starts, lengths)
        slots = self._place(hashes)
        self.lengths, self.numbers = np.zeros(self.size, np.int64), np.zeros(self.size, np.uint32)
        self.lengths[slots], self.numbers[slots] = lengths, list(numbers.values())
        self.words = np.zeros((width, self.size), np.uint64)
        for k in range(width):
            some = lengths > 8 * k
            self.words[k, slots[some]] = self._word(words, starts[some], lengths[some], k)

    @staticmethod
    def _words(data: np.ndarray) -> np.ndarray:
        """The eight bytes from each position as one number; ``data`` ends in eight more bytes."""
        return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    @staticmethod
    def _word(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, k: int) -> np.ndarray:
        return words[starts + 8 * k] & _FIRST_BYTES[np.minimum(lengths - 8 * k, 8)]

    def _hashes(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = mix(self._word(words, starts, lengths, 0) + lengths.astype(np.uint64) * _STEP)
        k, some = 1, np.flatnonzero(lengths > 8)
        while len(some):
            hashes[some] = mix(hashes[some] + self._word(words, starts[some], lengths[some], k))
            k += 1
            some = some[lengths[some] > 8 * k]
        return hashes

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        """Choose displacements, for the fullest buckets first; return each key's slot."""
        buckets = (hashes % np.uint64(max(1, self.size // 2))).astype(np.int64)
        self.moves = np.zeros(max(1, self.size // 2), np.uint64)
        taken, slots = np.zeros(self.size, bool), np.zeros(self.size, np.int64)
        order = np.argsort(buckets, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        for some in sorted((m for m in members if len(m) > 1), key=len, reverse=True):
            for tried in count(step=64):
                moves = np.arange(tried, tried + 64, dtype=np.uint64)
                places = self._slots(hashes[some], moves[:, None])
                ordered = np.sort(places, axis=1)
                fits = np.flatnonzero(~taken[places].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1))
                if len(fits):
                    break
            slots[some] = places[fits[0]]
            taken[slots[some]] = True
            self.moves[buckets[some[0]]] = moves[fits[0]]
        # A key alone in its bucket takes one of the slots left, named instead of a displacement.
        alone = np.array([m[0] for m in members if len(m) == 1], np.int64)
        slots[alone] = np.flatnonzero(~taken)
        self.moves[buckets[alone]] = slots[alone].astype(np.uint64) | self._STRAIGHT
        return slots

    def _slots(self, hashes: np.ndarray, moves: np.ndarray) -> np.ndarray:
        return (mix(hashes + moves * _STEP) % np.uint64(self.size)).astype(np.int64)

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For substrings of ``data``, which ends in eight more bytes: whether each is a key, and its number."""
        words = self._words(data)
        some = np.flatnonzero(lengths <= self.longest)
        starts, sizes = starts[some], lengths[some]
        hashes = self._hashes(words, starts, sizes)
        moves = self.moves[hashes % np.uint64(len(self.moves))]
        slots = np.where(moves >= self._STRAIGHT, (moves ^ self._STRAIGHT).astype(np.int64), self._slots(hashes, moves))
        same = self.lengths[slots] == sizes
        for k in range(len(self.words)):
            left = np.flatnonzero(same & (sizes > 8 * k))
            if not len(left):
                break
            same[left] = self.words[k, slots[left]] == self._word(words, starts[left], sizes[left], k)
        found, numbers = np.zeros(len(lengths), bool), np.zeros(len(lengths), np.uint32)
        found[some], numbers[some] = same, self.numbers[slots]
        return found, numbers


class RankEncoder:
    """Encoder and decoder of a rank file.  Memory grows with the longest run of
    text without a single blank between other characters, and with nothing else."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.spelling = {rank: token for token, rank in self.ranks.items()}
        self.whole = PerfectHash(self.ranks)
        self.cache: dict[bytes, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Join the adjacent parts of lowest rank, the leftmost first, until no pair is a token."""
        n, rank_of = len(piece), self.ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        #: Rank of the pair that starts at each part; -1 if there is none.
        pair = [rank_of(piece[i : i + 2], -1) for i in range(n - 1)] + [-1, -1]
        heap = [rank * n + i for i, rank in enumerate(pair) if rank >= 0]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), n)
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = -1
            if end < n:
                before[end] = i
                pair[i] = rank_of(piece[i : after[end]], -1)
                if pair[i] >= 0:
                    heappush(heap, pair[i] * n + i)
            else:
                pair[i] = -1
            if i:
                j = before[i]
                pair[j] = rank_of(piece[j:end], -1)
                if pair[j] >= 0:
                    heappush(heap, pair[j] * n + j)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def _merged(self, piece: bytes) -> bytes:
        ids = self.cache.get(piece)
        if ids is None:
            ids = array("I", self.merge(piece)).tobytes()
            if len(piece) <= CACHED_LENGTH:
                if len(self.cache) >= CACHED_PIECES:
                    self.cache.clear()
                self.cache[piece] = ids
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts, one after the other, and where each text's ids start
        (one more entry than texts)."""
        parts, bounds, total = [], np.zeros(len(offsets), np.int64), 0
        for start, end in self._windows(data, offsets):
            edges = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, end)] - start
            starts = pretoken_starts(data[start:end], edges)
            lengths = np.diff(starts, append=end - start)
            padded = np.concatenate([data[start:end], np.zeros(8, np.uint8)])
            found, numbers = self.whole.find(padded, starts, lengths)
            text = padded.tobytes()
            rest = [self._merged(text[i:j]) for i, j in zip(starts[~found].tolist(), (starts + lengths)[~found].tolist(), strict=True)]
            counts = np.ones(len(starts), np.int64)
            counts[~found] = [len(ids) // 4 for ids in rest]
            ids, whole = np.empty(counts.sum(), np.uint32), np.repeat(found, counts)
            ids[whole], ids[~whole] = numbers[found], np.frombuffer(b"".join(rest), np.uint32)
            before = np.concatenate([[0], np.cumsum(counts)]) + total
            inside = (offsets >= start) & (offsets < end)
            bounds[inside] = before[np.searchsorted(starts, offsets[inside] - start)]
            parts.append(ids)
            total += len(ids)
        bounds[offsets >= len(data)] = total
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32), bounds

    @staticmethod
    def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cut before blanks that follow a printed ASCII character, where a pre-token always starts."""
        start, size = 0, WINDOW_BYTES
        while start < len(data):
            end = start + size
            if end < len(data):
                part = data[start : end + 1]
                cuts = np.flatnonzero((part[1:] == 0x20) & (part[:-1] > 0x20) & (part[:-1] < 0x7F))
                texts = offsets[(offsets > start) & (offsets <= end)]
                end = max(start + cuts[-1] + 1 if len(cuts) else start, texts[-1] if len(texts) else start)
                if end == start:
                    size *= 2
                    continue
            yield start, min(int(end), len(data))
            start, size = int(end), WINDOW_BYTES

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids spell."""
        return b"".join(map(self.spelling.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> RankEncoder:
    """One encoder, with its cache, for each worker process."""
    return RankEncoder(path)


def encode_and_decode(documents: DataFrame, ranks: str) -> DataFrame:
    """Encode each ``text`` and decode its ids again: doc_id, ids (little-endian
    unsigned 32-bit integers) and decoded (bytes).

    Null and empty texts have no ids and decode to nothing.  Only ``doc_id`` and
    ``text`` are read; repeated rows stay.
    """
    return _coded(documents, ranks, "ids binary, decoded binary", lambda ids, decoded: (ids.tobytes(), decoded))


def coding_digests(documents: DataFrame, ranks: str) -> DataFrame:
    """Like ``encode_and_decode``, with the ids' number and SHA-256 digests of ids
    and decoded bytes in place of both."""

    def digest(ids: np.ndarray, decoded: bytes) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()

    return _coded(documents, ranks, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _coded(documents: DataFrame, ranks: str, columns: str, result: Callable[[np.ndarray, bytes], tuple]) -> DataFrame:
    names = [column.split()[0] for column in columns.split(", ")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        for batch in slices(batches, "text", WINDOW_BYTES):
            ids, bounds = encoder.encode(*flat_text(batch.column("text")))
            rows = [result(part, encoder.decode(part)) for part in np.split(ids, bounds[1:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], names=["doc_id", *names]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(code, f"doc_id {id_type}, {columns}")


def run_rank_encoding(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual 50k ranks."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return coding_digests(documents, vocabulary_path(tokenizer_dir, MULTILINGUAL_RANKS))
