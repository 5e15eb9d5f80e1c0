"""How a text looks, apart from its words: the shapes of its characters and repeated words.

Characters fall into classes (lower case, capital, digit, space, line end, each
ASCII sign, the rest); features are the shares of runs of three classes and the
share of words that repeat the word before them.  Linear models on these know
lists, tables, shouting and sprinkled signs in any language.
"""

from __future__ import annotations

from functools import lru_cache
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, functions as F

from panelcast.llm.columns import excerpt

#: Rows of the feature weights: all runs of three classes of 64, then repeated words, then a constant.
REPEATS, CONSTANT = 1 << 18, (1 << 18) + 1
FEATURES = CONSTANT + 1


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """For every code point, its class."""
    table = np.full(0x110000, 5, np.uint32)
    for code in range(0x3000):
        char = chr(code)
        table[code] = 1 if char.islower() else 2 if char.isupper() else 3 if char.isdigit() else 4 if char.isspace() else 5
    for rank, sign in enumerate("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"):
        table[ord(sign)] = 7 + rank
    table[ord("\n")] = 6
    return table


def runs(text: str) -> np.ndarray:
    """The feature row of the run of three classes around each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.zeros(len(codes) + 2, np.uint32)
    kinds[1:-1] = _classes()[codes]
    return kinds[:-2] << 12 | kinds[1:-1] << 6 | kinds[2:]


def repeats(text: str) -> float:
    """Share of the words that equal the word before them."""
    words = text.split()
    return sum(map(eq, words, words[1:])) / len(words) if words else 0.0


def score(text: str, weights: np.ndarray) -> float:
    """The linear model's value for a text."""
    shape = float(weights[runs(text)].mean()) if text else 0.0
    return shape + float(weights[REPEATS]) * repeats(text) + float(weights[CONSTANT])


class Table:
    """Features of many texts as sparse rows, for training."""

    def __init__(self, texts: list[str]):
        columns, values, sizes = [], [], []
        for text in texts:
            column, count = np.unique(runs(text), return_counts=True)
            columns.append(np.r_[column, REPEATS, CONSTANT])
            values.append(np.r_[count / max(1, len(text)), repeats(text), 1.0])
            sizes.append(len(column) + 2)
        self.columns, self.values = np.concatenate(columns).astype(int), np.concatenate(values)
        self.owner = np.repeat(np.arange(len(texts)), sizes)
        self.count = len(texts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.columns] * self.values, self.count)

    def gradient(self, error: np.ndarray) -> np.ndarray:
        """Gradient of the weights from that of each text's score."""
        return np.bincount(self.columns, error[self.owner] * self.values, FEATURES)


class Descent:
    """Adam steps on a vector of weights."""

    def __init__(self, size: int, rate: float):
        self.weights, self.rate, self.step = np.zeros(size), rate, 0
        self.mean, self.square = np.zeros(size), np.zeros(size)

    def down(self, gradient: np.ndarray) -> None:
        self.step += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient ** 2 - self.square)
        size = np.sqrt(self.square / (1 - 0.999 ** self.step)) + 1e-8
        self.weights -= self.rate * self.mean / (1 - 0.9 ** self.step) / size


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                    per_value: int, longest: int = 20_000) -> list[tuple[str, int]]:
    """(text, label) of up to ``per_value`` documents for each of the labels 0 and 1.

    Only these rows reach the driver; the labels drawn for them are few enough to
    broadcast.  Of longer texts it is an excerpt of ``longest`` characters.
    """
    sample = []
    for value in (0, 1):
        drawn = (labels.where((F.col(label) == value) & F.col(key).isNotNull()).select(key).distinct()
                 .orderBy(F.xxhash64(key), key).limit(per_value))
        texts = documents.join(F.broadcast(drawn), key).where(F.col(text).isNotNull()).select(excerpt(text, longest, 5)).limit(per_value)
        sample += [(text, value) for text in sorted(r[0] for r in texts.collect())]
    return sample
