"""Fast exact encoding with a word-end BPE vocabulary of the ``tokenizers`` library.

A text is cut at blanks and line ends, where such a vocabulary never joins
tokens, and each distinct word is encoded once per worker.  Words in plain Latin
letters go through ``tiktoken`` with the same merges; every other word, and every word of a
vocabulary with other rules, through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 700_000
CACHED_LENGTH = 48

_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
_PLAIN_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def vocabulary_path(folder: str | None, name: str) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, others for code points from 256."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        self.added = [token["content"] for token in rules["added_tokens"]]
        self.plain = self._same_merges(rules)

    @staticmethod
    def _same_merges(rules: dict) -> tiktoken.Encoding | None:
        """The vocabulary with a blank for the end of a word, if its rules are
        those that the plain path follows."""
        steps = [step["type"] for step in (rules["normalizer"] or {}).get("normalizers", [])]
        splits = [s.get("pattern", {}).get("Regex") for s in (rules["pre_tokenizer"] or {}).get("pretokenizers", [])]
        end = rules["model"].get("end_of_word_suffix")
        if steps != ["NFC", "Replace", "Lowercase"] or splits != [_PIECES, None] or not end:
            return None
        alphabet = byte_alphabet()
        added = {token["content"] for token in rules["added_tokens"]}
        ranks = {}
        for token, number in rules["model"]["vocab"].items():
            if token not in added:
                closed = token.endswith(end)
                letters = token[: -len(end)] if closed else token
                ranks[bytes(alphabet[c] for c in letters) + b" " * closed] = number
        return tiktoken.Encoding("words", pat_str="[^ ]+ | ", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if not word:
            ids = b""
        elif self.plain and _PLAIN.fullmatch(word) and not any(token in word for token in self.added):
            pieces = _PLAIN_PIECES.findall(word.lower())
            ids = array("I", self.plain.encode_ordinary(" ".join(pieces) + " ")).tobytes()
        else:
            ids = array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """All ids of a text; none for a null text."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder, with its cache, for each worker process."""
    return WordEncoder(path)
