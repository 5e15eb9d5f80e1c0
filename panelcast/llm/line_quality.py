"""Keep or drop documents by the share of their lines that is content.

A linear-chain conditional random field labels each line of a text as content or
boilerplate: a line's own score comes from how it looks, and neighbouring lines
tend to share a label.  Viterbi decoding gives the best labels of all lines
together.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import exp

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from panelcast.llm import style
from panelcast.llm.columns import text_function

SYMBOLS = b"#*$%&|<>"
SPACES = bytes([9, 10, 11, 12, 13, 32])
WINDOW = 8


@dataclass
class LineModel:
    """``weights`` score a line as content, ``change`` is the cost of a new label, ``least`` the content share to keep."""

    weights: np.ndarray
    change: float
    least: float


def _lines(text: str) -> list[str]:
    return [line for line in text.split("\n") if line.strip()]


def viterbi(scores: list[float], change: float) -> list[bool]:
    """The best labels (true: content) of lines with these scores."""
    content = other = 0.0
    back = []
    for score in scores:
        back.append((content >= other - change, other >= content - change))
        content, other = max(content, other - change) + score, max(other, content - change)
    labels, now = [], content >= other
    for stay_content, stay_other in reversed(back):
        labels.append(now)
        now = stay_content if now else not stay_other
    return labels[::-1]


def _marginals(scores: list[float], change: float) -> tuple[list[float], float]:
    """Chance of content for each line, and the expected number of label changes."""
    turn = exp(-change)
    own = [exp(min(30.0, max(-30.0, score))) for score in scores]
    ahead, content = [], 0.5
    for i, value in enumerate(own):
        if i:
            content = content + turn * (1 - content), turn * content + (1 - content)
            content = content[0] / (content[0] + content[1])
        content = content * value / (content * value + 1 - content)
        ahead.append(content)
    chances, changes, a, b = [0.0] * len(own), 0.0, 1.0, 1.0
    for i in range(len(own) - 1, -1, -1):
        chances[i] = ahead[i] * a / (ahead[i] * a + (1 - ahead[i]) * b)
        if i:
            a, before = a * own[i], ahead[i - 1]
            apart = turn * (before * b + (1 - before) * a)
            changes += apart / (apart + before * a + (1 - before) * b)
            a, b = (a + turn * b), (turn * a + b)
            a, b = a / (a + b), b / (a + b)
    return chances, changes


def fit(sample: list[tuple[str, int]], epochs: int = 60, clean_losses: float = 0.002) -> LineModel:
    """Train on texts labelled 1 (good) or 0; all lines of a text carry its label.

    The share of content to keep is the highest, up to one half, that loses at most
    the share ``clean_losses`` of the good texts.  With one label only, all is kept.
    """
    sample = [(lines, label) for text, label in sample if (lines := _lines(text))]
    if len({label for _, label in sample}) < 2:
        return LineModel(np.zeros(style.FEATURES), 1.0, 0.0)
    table = style.Table([line for lines, _ in sample for line in lines])
    sizes = np.array([len(lines) for lines, _ in sample])
    ends = sizes.cumsum()
    target = np.repeat([float(label) for _, label in sample], sizes)
    # Each text counts once, and either label for one half.
    share = np.mean([label for _, label in sample])
    weight = np.repeat([0.5 / (share if label else 1 - share) / len(lines) / len(sample) for lines, label in sample], sizes)
    descent, change = style.Descent(style.FEATURES, 0.3), 1.0
    for _ in range(epochs):
        scores = table.scores(descent.weights).tolist()
        found = [_marginals(scores[end - size:end], change) for end, size in zip(ends, sizes, strict=True)]
        # The labels given never change within a text, so each expected change raises the cost.
        change = min(3.0, change + 0.5 * sum(changes for _, changes in found) / sizes.sum())
        error = np.array([chance for chances, _ in found for chance in chances]) - target
        descent.down(table.gradient(error * weight) + 1e-6 * descent.weights)
    model = LineModel(descent.weights.astype(np.float32), change, 0.0)
    good = [content_share(lines, model) for lines, label in sample if label]
    return LineModel(model.weights, change, min(0.5, float(np.quantile(good, clean_losses))))


def content_share(lines: list[str], model: LineModel) -> float:
    """Share of the characters that lie in content lines; 1 for a text without lines."""
    labels = viterbi([style.score(line, model.weights) for line in lines], model.change)
    sizes = [len(line) for line in lines]
    return sum(n for n, content in zip(sizes, labels, strict=True) if content) / sum(sizes) if lines else 1.0


def _repeated(words: list[bytes]) -> int:
    """Number of words that lie in runs of eight words found twice or more."""
    if len(words) < WINDOW + 1:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    # Equal runs get equal numbers: of two words, of four, of eight.
    for size in (1, 2, 4):
        pairs = ids[:-size] * (len(words) + 1) + ids[size:]
        ids = np.unique(pairs, return_inverse=True)[1]
    twice = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(twice), 1)
    np.add.at(edges, np.flatnonzero(twice) + WINDOW, -1)
    return int((edges.cumsum() > 0).sum())


def counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated runs."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = Counter(line for line in data.split(b"\n") if line.split(None, 1))
    return (len(words), len(text) - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)),
            sum(lines.values()) - len(lines), _repeated(words))


RESULT = StructType([StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                    + [StructField("content_share", DoubleType()), StructField("base_failed", BooleanType()),
                       StructField("kept", BooleanType())])


def judge(documents: DataFrame, model: LineModel, text: str = "text", least_words: int = 20,
          most_repeated: float = 0.3) -> DataFrame:
    """Add a struct ``quality``: counts, ``content_share``, ``base_failed`` and ``kept``.

    A text with few words, or too many in runs that repeat, fails in any case; the
    others are kept if enough of them is content.  A null text has no words and
    fails.  A column ``quality`` is replaced.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    most = round(100 * most_repeated)

    def start():
        known = held.value

        def one(value: str) -> tuple:
            found = counts(value)
            failed = found[0] < least_words or 100 * found[4] > most * found[0]
            share = content_share(_lines(value), known)
            return *found, share, failed, not failed and share >= known.least
        return one

    return documents.withColumn("quality", text_function(RESULT, start)(F.col(text)))
