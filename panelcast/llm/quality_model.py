"""Quality scores learned from good examples and unlabelled text.

Positive-unlabelled learning: trusted good texts and ordinary ones, whose share of
good texts (the class prior) is estimated, give an unbiased estimate of the risk on
bad texts without a single bad example.  A negative estimate means overfitting, so
it is held at zero or above.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType

from panelcast.llm import style
from panelcast.llm.columns import excerpt, text_function


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def fit(positive: list[str], unlabelled: list[str], prior: float, steps: int = 300) -> np.ndarray:
    """Weights that minimise the non-negative risk with the logistic loss."""
    if not positive or not unlabelled:
        weights = np.zeros(style.FEATURES)
        weights[style.CONSTANT] = np.log(max(prior, 1e-3) / max(1 - prior, 1e-3))
        return weights
    good, other = style.Table(positive), style.Table(unlabelled)
    descent = style.Descent(style.FEATURES, 0.3)
    for _ in range(steps):
        p, u = good.scores(descent.weights), other.scores(descent.weights)
        # Risk of calling texts bad: of the unlabelled ones, less what the good ones among them add.
        bad = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        from_good = good.gradient(_chance(p) / len(p))
        from_other = other.gradient(_chance(u) / len(u))
        as_good = good.gradient((_chance(p) - 1) / len(p))
        negative = from_other - prior * from_good
        # Below zero, step back from the overfitted part alone.
        descent.down((prior * as_good + negative if bad >= 0 else -negative) + 1e-5 * descent.weights)
    return descent.weights


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          examples: int = 2000, longest: int = 20_000) -> np.ndarray:
    """Fit on up to ``examples`` good texts and twice as many drawn from all documents.

    The prior is the share of good ones among the labelled documents.  These
    samples, of longer texts an excerpt of ``longest`` characters, are all that reaches the driver.
    """
    good = [t for t, value in style.labelled_sample(documents, labels, key, text, label, examples, longest) if value]
    known = labels.where(F.col(label).isin(0, 1)).agg(F.count("*").alias("n"), F.sum(label).alias("good")).first()
    prior = ((known["good"] or 0) + 1) / (known["n"] + 2)
    texts = documents.where(F.col(text).isNotNull())
    share = min(1.0, 2 * examples / max(1, texts.count()))
    # The limit only guards the driver: a fair draw stays far below it.
    drawn = texts.where(F.rand(17) < share).select(excerpt(text, longest, 18)).limit(3 * examples).collect()
    return fit(good, sorted(r[0] for r in drawn), prior)


def rate(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``score``, the chance that the text is good; a null text is scored as an empty one."""
    held = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def start():
        known = held.value
        return lambda value: float(_chance(np.float64(style.score(value, known))))

    return documents.withColumn("score", text_function(DoubleType(), start)(F.col(text)))
