"""Byte-level BPE encoding and decoding as streaming transducers.

Applying a merge list needs the whole input; this encoder needs only a bounded
look back.  For every prefix of the input exactly one token can end its
encoding: the one that spells the prefix's last bytes and that the merge list
never joins with the token before it.  That token follows from the last tokens
of the prefixes up to ``lookahead`` bytes shorter, where ``lookahead`` is the
longest token the merge list can build.  A token is emitted as soon as the
encodings of all those prefixes share it, because every continuation does too.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.text import slices
from ledgerline.llm.tokens import byte_alphabet, vocabulary_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
CACHED_ENTRIES = 1_000_000
CACHED_LENGTH = 48

_S = r"\p{White_Space}"
_PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|{_S}+(?=\Z|{_S})|{_S}+"
)
#: White space whose cut depends on more than the next word.
_LONG_BLANK = regex.compile(rf"{_S}{_S}(?:{_S}|\Z)")


class MergeList:
    """Tokens and merges of a byte-level vocabulary, with the pairs of tokens that stay apart."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        alphabet = byte_alphabet()
        self.spelling = {number: bytes(alphabet[c] for c in token) for token, number in vocabulary.items()}
        self.merges: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = (vocabulary[left], vocabulary[right])
            self.merges.setdefault(pair, rank)
            made.setdefault(vocabulary[left + right], (*pair, rank))
        self.made = made
        # Tokens that no merge makes never come out of an encoding.
        self.tokens = {s: n for n, s in self.spelling.items() if len(s) == 1 or n in made}
        self.lookahead = max(map(len, self.tokens))
        sizes: dict[bytes, set[int]] = {}
        for spelling in self.tokens:
            if len(spelling) > 2:
                sizes.setdefault(spelling[-3:], set()).add(len(spelling))
        #: Lengths of the tokens that end in the given three bytes, and 2 and 1.
        self.sizes = {end: (*sorted(found, reverse=True), 2, 1) for end, found in sizes.items()}
        self.apart: dict[tuple[int, int], bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at the left (0) or right (1) end of a token while it is
        built, each with the rank of the merge that replaces it."""
        steps: list[tuple[int, float]] = [(token, math.inf)]
        while (parts := self.made.get(steps[-1][0])) is not None:
            steps.append((parts[side], parts[2]))
        return steps[::-1]

    def stay_apart(self, first: int, second: int) -> bool:
        """Whether the merge list leaves two adjacent tokens as they are."""
        found = self.apart.get((first, second))
        if found is None:
            left, right = self.edge(first, 1), self.edge(second, 0)
            i = j = 0
            while True:
                (a, a_until), (b, b_until) = left[i], right[j]
                rank = self.merges.get((a, b), math.inf)
                if rank < a_until and rank <= b_until and rank < math.inf:
                    found = False
                    break
                if a_until == b_until == math.inf:
                    found = True
                    break
                if a_until <= b_until:
                    i += 1
                else:
                    j += 1
            if len(self.apart) >= CACHED_ENTRIES:
                self.apart.clear()
            self.apart[first, second] = found
        return found


class StreamEncoder:
    """Encodes one piece of text fed in parts; memory does not grow with its length."""

    def __init__(self, merge_list: MergeList):
        self.rules = merge_list
        self.held = 8 * merge_list.lookahead
        self.data = b""
        #: Last token of each prefix from the last emitted boundary on.
        self.last: list[int] = [-1]

    def feed(self, data: bytes) -> list[int]:
        """Take more bytes; return the tokens that are now certain."""
        ids: list[int] = []
        for start in range(0, len(data), self.held):
            self._extend(data[start : start + self.held])
            if len(self.last) > self.held:
                ids += self._settled()
        return ids

    def finish(self) -> list[int]:
        """The remaining tokens; the encoder is then ready for another piece."""
        ids = self._emit(len(self.data))
        self.data, self.last = b"", [-1]
        return ids

    def _extend(self, more: bytes) -> None:
        data = self.data = self.data + more
        last, token, sizes = self.last, self.rules.tokens.get, self.rules.sizes.get
        known, apart = self.rules.apart.get, self.rules.stay_apart
        for end in range(len(last), len(data) + 1):
            for size in sizes(data[end - 3 : end], (2, 1)) if end > 2 else (2, 1):
                if size <= end and (found := token(data[end - size : end])) is not None:
                    before = last[end - size]
                    if before < 0 or (fits := known((before, found))) or fits is None and apart(before, found):
                        last.append(found)
                        break
            else:
                raise ValueError("the vocabulary lacks single bytes")

    def _settled(self) -> list[int]:
        """Tokens up to the last boundary that all continuations share."""
        n = len(self.data)
        ends = set(range(max(0, n + 1 - self.rules.lookahead), n + 1))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(self.rules.spelling[self.last[end]]))
        return self._emit(ends.pop())

    def _emit(self, end: int) -> list[int]:
        ids, at = [], end
        while at > 0:
            ids.append(self.last[at])
            at -= len(self.rules.spelling[self.last[at]])
        self.data, self.last = self.data[end:], self.last[end:]
        return ids[::-1]


class _Chunks(dict):
    """Ids of a chunk of text after a given prefix, remembered for short chunks."""

    def __init__(self, encode, prefix: str):
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk if chunk[:1] == "\n" else self.prefix + chunk)
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_ENTRIES:
                self.clear()
            self[chunk] = ids
        return ids


class ByteBpe:
    """Encoder and decoder of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        vocabulary = rules["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"]]
        self.merge_list = MergeList(vocabulary, merges)
        self.stream = StreamEncoder(self.merge_list)
        self.spelling = self.merge_list.spelling | {t["id"]: t["content"].encode() for t in rules["added_tokens"]}
        self.added = {token["content"]: array("I", [token["id"]]).tobytes() for token in rules["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.after_blank, self.first = _Chunks(self._pieces, " "), _Chunks(self._pieces, "")

    def _pieces(self, text: str) -> bytes:
        ids = array("I")
        for piece in _PIECES.findall(text):
            data = piece.encode()
            whole = self.merge_list.tokens.get(data)
            if whole is None:
                ids.extend(self.stream.feed(data))
                ids.extend(self.stream.finish())
            else:
                ids.append(whole)
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            parts = self.added_pattern.split(text)
            return b"".join(self.added[part] if k % 2 else self._plain(part) for k, part in enumerate(parts))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if _LONG_BLANK.search(text):
            return self._pieces(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return (self.first[first] if first else b"") + b"".join(map(self.after_blank.__getitem__, rest))

    def decoded(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of the ids, part by part: bytes that do not yet end a character
        wait for the next ones; bytes that cannot become one turn into U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        spelling, waiting = self.spelling.__getitem__, array("I", ids)
        for start in range(0, len(waiting), 1 << 16):
            yield state.decode(b"".join(map(spelling, waiting[start : start + (1 << 16)])))
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One codec, with its caches, for each worker process."""
    return ByteBpe(path)


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each ``text`` and decode its ids again: doc_id, ids and decoded.

    Null and empty texts have no ids and decode to an empty text.  Only
    ``doc_id`` and ``text`` are read; repeated rows stay.
    """
    return _coded(documents, vocabulary, "ids binary, decoded string", lambda ids, text: (ids, text))


def coding_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Like ``encode_and_decode``, with the ids' number and SHA-256 digests of
    ids and decoded text in place of both."""

    def digest(ids: bytes, text: str) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _coded(documents, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _coded(documents: DataFrame, vocabulary: str, columns: str, result) -> DataFrame:
    names = [column.split()[0] for column in columns.split(", ")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe(vocabulary)
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text)
                rows.append(result(ids, "".join(codec.decoded(array("I", ids)))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], names=["doc_id", *names]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(code, f"doc_id {id_type}, {columns}")


def run_byte_bpe(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return coding_digests(documents, vocabulary_path(tokenizer_dir, BYTE_VOCABULARY))
