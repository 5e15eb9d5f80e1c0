"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its letter n-grams (one to three
letters, word ends included), hashed into a fixed number of rows.  A linear
softmax on the average gives the probability of each language.  Training is
stochastic gradient descent in numpy on a bounded sample of labelled texts; the
probabilities are then calibrated, and a threshold for rejection is set, on
texts kept out of training.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelcast.llm.columns import excerpt, text_function, unused

UNKNOWN = "und"
BUCKET_BITS = 16
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass
class LanguageModel:
    """``weights``: a row of language scores for each hashed subword."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str) -> np.ndarray:
    """Rows of the letter n-grams of a text; none if it has no letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint32)
    codes = np.where(letter, codes, 0)
    shift = np.uint32(32 - BUCKET_BITS)
    one = codes * MULTIPLIERS[0]
    two = (one[:-1] ^ codes[1:]) * MULTIPLIERS[1]
    three = (two[:-1] ^ codes[2:]) * MULTIPLIERS[2]
    # A gap may only stand at an end of an n-gram, never inside it.
    return np.concatenate([one[letter], two[letter[:-1] | letter[1:]], three[letter[1:-1]]]) >> shift


def _pieces(texts: list[str], rng: np.random.Generator, per_text: int = 6) -> list[tuple[int, str]]:
    """Cuttings of 20 to 400 characters, so that the model also learns from short texts."""
    cuttings = []
    for i, text in enumerate(texts):
        for size in rng.integers(20, 400, per_text):
            at = int(rng.integers(0, max(1, len(text) - int(size))))
            cuttings.append((i, text[at:at + int(size)]))
    return cuttings


def fit(texts: list[str], languages: list[str], dimensions: int = 16, epochs: int = 4,
        rate: float = 20.0, batch: int = 64, false_rejects: float = 0.001,
        seed: int = 7) -> LanguageModel:
    """Train on labelled texts; every tenth text calibrates instead.

    The threshold rejects at most the share ``false_rejects`` of the calibration
    texts that are recognised rightly, and never a text whose language is more
    likely right than wrong.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    if not names:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 0.5)
    target = np.array([names.index(x) for x in languages])
    kept = np.arange(len(texts)) % 10 == 9
    rows, labels = [], []
    for i, piece in _pieces(texts, rng):
        if not kept[i] and len(found := subwords(piece)):
            rows.append(found)
            labels.append(target[i])
    labels = np.array(labels, int)
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    output = rng.normal(0, 0.1, (dimensions, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    steps = max(1, epochs * -(-len(rows) // batch))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            sizes = np.array([len(rows[i]) for i in chosen])
            joined = np.concatenate([rows[i] for i in chosen])
            hidden = np.add.reduceat(embedding[joined], np.r_[0, sizes.cumsum()[:-1]], 0) / sizes[:, None]
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            pace = np.float32(rate * (1 - step / steps) / len(chosen))
            back = (error @ output.T) / sizes[:, None] * pace
            output -= pace / 20 * hidden.T @ error
            bias -= pace / 20 * error.sum(0)
            np.subtract.at(embedding, joined, np.repeat(back.astype(np.float32), sizes, 0))
            step += 1
    model = LanguageModel(names, embedding @ output, bias, 0.5)
    return _calibrated(model, [t for t, k in zip(texts, kept, strict=True) if k], target[kept], false_rejects)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def _scores(model: LanguageModel, text: str) -> np.ndarray | None:
    found = subwords(text)
    return model.weights[found].mean(0) + model.bias if len(found) else None


def _calibrated(model: LanguageModel, texts: list[str], target: np.ndarray,
                false_rejects: float) -> LanguageModel:
    """Scale the scores by the temperature that suits unseen texts best, then set the threshold."""
    scored = [(s, y) for s, y in ((_scores(model, t), y) for t, y in zip(texts, target, strict=True))
              if s is not None]
    if not scored:
        return model
    scores, labels = np.array([s for s, _ in scored]), np.array([y for _, y in scored])
    own = np.arange(len(labels))

    def loss(heat: float) -> float:
        return -np.log(_softmax(scores / heat)[own, labels] + 1e-9).mean()

    heat = min((2.0 ** k for k in np.arange(-2, 3.5, 0.5)), key=loss)
    chance = _softmax(scores / heat)
    right = chance.argmax(1) == labels
    threshold = min(0.5, float(np.quantile(chance.max(1)[right], false_rejects))) if right.any() else 0.5
    return LanguageModel(model.languages, (model.weights / heat).astype(np.float32),
                         model.bias / heat, threshold)


def train(documents: DataFrame, text: str = "text", language: str = "lang",
          per_language: int = 400, longest: int = 20_000) -> LanguageModel:
    """Fit on about ``per_language`` labelled texts of each language.

    The sample is the only thing that reaches the driver: texts drawn at random over
    the whole table, of longer ones an excerpt of ``longest`` characters.  Rows without a
    text or a language teach nothing; a table without any gives a model that
    knows no language.
    """
    labelled = documents.select(F.col(text).alias("text"), F.col(language).alias("language")).where(
        "text is not null and language is not null")
    known = labelled.groupBy("language").count().collect()
    share = F.lit(0.0)
    for row in known:
        share = F.when(F.col("language") == row["language"], min(1.0, per_language / row["count"])).otherwise(share)
    drawn = (labelled.where(F.rand(11) < share).select(excerpt("text", longest, 12).alias("text"), "language")
             .limit(2 * per_language * max(1, len(known))).collect())
    drawn.sort(key=lambda r: (r["language"], r["text"]))
    order = np.random.default_rng(3).permutation(len(drawn))
    return fit([drawn[i]["text"] for i in order], [drawn[i]["language"] for i in order])


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every document.

    ``score`` is the calibrated probability of the predicted language.  A null
    text or one without a letter gets ``und``, score 0 and is not accepted; nor is
    a text whose score is under the model's threshold.  Columns of these names
    are replaced.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        known = held.value

        def one(value: str) -> tuple[str, float]:
            scores = _scores(known, value)
            if scores is None or not known.languages:
                return UNKNOWN, 0.0
            chance = _softmax(scores)
            best = int(chance.argmax())
            return known.languages[best], float(chance[best])
        return one

    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    name = unused(documents, "_language")
    found = documents.withColumn(name, text_function(kind, start)(F.col(text)))
    return found.withColumns({
        "lang_pred": F.col(f"{name}.lang_pred"), "score": F.col(f"{name}.score"),
        "accepted": (F.col(f"{name}.lang_pred") != UNKNOWN) & (F.col(f"{name}.score") >= model.threshold),
    }).drop(name)
