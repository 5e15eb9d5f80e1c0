"""Byte-pair encoding and decoding with an automaton compiled from the merges.

The automaton reads tokens: its states are the tokens last read, and an arc says
which token may follow in a correct encoding.  It starts as one that takes any
bytes.  Each merge of ``left`` and ``right`` then adds a gadget: the state of
``left`` loses its arc for ``right``, every state with an arc for ``left`` gets
one for the new token, and the new token's state copies the arcs of ``right``.
Spelled out in bytes, exactly one path reads a given word, so a word is encoded
in one pass from left to right.  Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField, StructType

from panelcast.llm.columns import text_function, unused

#: How the vocabulary's texts are split into words before encoding.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of characters up to U+024F, which the faster standard module can split.
LETTER, DIGIT, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", r"\t-\r\x20\x85\xa0"
LATIN = (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^{SPACE}{LETTER}{DIGIT}]+"
         f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words that a task remembers in each of two generations.
REMEMBERED = 100_000


def _letters_of_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Automaton:
    """Arcs between tokens, and the spelling of tokens in bytes.

    Arcs are worked out when first asked for: all of them would be the square of
    the vocabulary.  ``cut`` has the merge that removed an arc, ``made`` has the
    merge that made a token, with its halves.
    """

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]):
        self.labels = labels
        self.cut: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        bytes_only = {t for t, label in labels.items() if len(label) == 1}
        live = set(bytes_only)
        for step, (left, right, token) in enumerate(merges):
            if left in live and right in live and token not in live and self._arc(left, right, 2 * step):
                self.made[token] = (step, left, right)
                live.add(token)
            self.cut.setdefault((left, right), step)
        self.spelled = {labels[token]: token for token in live}
        #: The length of the longest token with these first two bytes.
        self.reach: dict[bytes, int] = {}
        for label in self.spelled:
            self.reach[label[:2]] = max(len(label), self.reach.get(label[:2], 1))

    def _arc(self, state: int, token: int, before: int) -> bool:
        """Whether the state had an arc for the token before a moment; merge k cuts at 2k, adds at 2k + 1."""
        while True:
            if 2 * self.cut.get((state, token), 1 << 60) < before:
                return False
            a, b = self.made.get(state, (-1,)), self.made.get(token, (-1,))
            if a[0] < 0 and b[0] < 0:
                return True
            if a[0] > b[0]:
                before, state = 2 * a[0], a[2]
            elif a[0] < b[0]:
                before, token = 2 * b[0] + 1, b[1]
            else:
                before, state, token = 2 * a[0], a[2], b[1]

    def _follows(self, state: int, token: int) -> bool:
        arc = self.arcs.get((state, token))
        if arc is None:
            if len(self.arcs) > REMEMBERED:
                self.arcs.clear()
            arc = self.arcs[state, token] = self._arc(state, token, 1 << 59)
        return arc

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one word: the labels on the only path that spells it.

        Takes the longest arc first.  All paths to a place in the word end in the
        same state, so a place that led nowhere is not tried again.
        """
        spelled, reach, size = self.spelled, self.reach, len(word)
        path: list[tuple[int, int, int]] = []
        at, state, dead = 0, -1, set()
        end = min(size, reach.get(word[:2], 1))
        while at < size:
            while end > at:
                token = spelled.get(word[at:end])
                if token is not None and end not in dead and (state < 0 or self._follows(state, token)):
                    path.append((at, state, end))
                    at, state = end, token
                    end = min(size, at + reach.get(word[at:at + 2], 1))
                    break
                end -= 1
            else:
                dead.add(at)
                at, state, end = path.pop()
                end -= 1
        return [state for _, state, _ in path[1:]] + [state] * bool(path)


def _read(vocabulary: str) -> dict:
    with open(vocabulary, encoding="utf-8") as file:
        return json.load(file)


def _labels(read: dict) -> tuple[dict[int, bytes], dict[str, int]]:
    """The bytes of every token by id, and the ids of special tokens by name."""
    letters, special = _letters_of_bytes(), {t["content"]: t["id"] for t in read["added_tokens"]}
    return {i: bytes(letters[c] for c in word) for word, i in read["model"]["vocab"].items() if word not in special}, special


class Encoder(dict):
    """Encodes texts to packed little-endian unsigned 32-bit ids; a dict of the words seen.

    When it is full, its words become the older generation and only those that
    come up again are taken over.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        read = _read(vocabulary)
        labels, self.special = _labels(read)
        ids = {word: i for i, word in labels.items()}
        letters = _letters_of_bytes()
        merges = []
        for pair in read["model"]["merges"]:
            left, right = (bytes(letters[c] for c in half) for half in (pair.split(" ") if isinstance(pair, str) else pair))
            merges.append((ids[left], ids[right], ids[left + right]))
        self.automaton = Automaton(labels, merges)
        self.split = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.words, self.latin, self.beyond = regex.compile(WORDS), re.compile(LATIN), re.compile("[^\x00-\u024f]")
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(word)
        if packed is None:
            tokens = self.automaton.encode(word.encode("utf-8", "replace"))
            packed = struct.pack(f"<{len(tokens)}I", *tokens)
        self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        parts, at = [], 0
        words = self.words if self.beyond.search(text) else self.latin
        for special in self.split.finditer(text):
            parts += map(self.__getitem__, words.findall(text[at:special.start()]))
            parts.append(np.array([self.special[special[0]]], "<u4").tobytes())
            at = special.end()
        parts += map(self.__getitem__, words.findall(text[at:] if at else text))
        return b"".join(parts)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary file, compiled once in a worker process."""
    return Encoder(vocabulary)


@lru_cache(maxsize=1)
def decoder(vocabulary: str) -> Callable[[bytes], str]:
    """The function that joins the labels of packed token ids; it needs no merges."""
    labels, special = _labels(_read(vocabulary))
    labels |= {i: name.encode() for name, i in special.items()}
    return lambda ids: b"".join(map(labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(documents: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``tokens``: the text's token ids, packed as little-endian unsigned 32-bit integers.

    The vocabulary file must be readable under the same path on every worker.  A
    null text is an empty one and has no tokens; the names of special tokens in a
    text become those tokens.  A column ``tokens`` is replaced.
    """
    path = vocabulary or default_vocabulary()
    return documents.withColumn("tokens", text_function(BinaryType(), lambda: encoder(path).encode)(F.col(text)))


def encode_exactly(documents: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``tokens`` as :func:`encode_texts` does, and ``round_trip``: whether they decode to the very text."""
    path = vocabulary or default_vocabulary()

    def start():
        encode, decode = encoder(path).encode, decoder(path)

        def one(value: str) -> tuple[bytes, bool]:
            tokens = encode(value)
            return tokens, decode(tokens) == value
        return one

    kind = StructType([StructField("tokens", BinaryType()), StructField("round_trip", BooleanType())])
    name = unused(documents, "_coded")
    coded = documents.withColumn(name, text_function(kind, start)(F.col(text)))
    return coded.withColumns({"tokens": F.col(f"{name}.tokens"), "round_trip": F.col(f"{name}.round_trip")}).drop(name)


def decode_tokens(documents: DataFrame, vocabulary: str | None = None, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``: the text of packed token ids; null or empty tokens give an empty text."""
    path = vocabulary or default_vocabulary()
    return documents.withColumn(
        "decoded", text_function(StringType(), lambda: decoder(path), binary=True)(F.col(tokens)))
