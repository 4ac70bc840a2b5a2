"""Score the quality of texts with random-indexing vectors and a small network.

Every word form has a sparse random index vector. A form's context vector sums
the index vectors of its neighbours in the training texts; a document is the
mean of its words' context vectors. A two-layer network maps that to a logit,
and a temperature fitted on texts the network did not see makes it a
probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.shared import bounded_sample

#: Word form that stands for a word equal to the one before it.
REPEATED = "\n"
#: Word form of everything that training did not see.
UNKNOWN = ""


@dataclass
class QualityModel:
    """Word forms with their context vectors, and the network's weights."""

    forms: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def document_vector(self, text: str | None) -> np.ndarray:
        ids = form_ids(text, self.forms)
        counts = np.bincount(ids, minlength=len(self.vectors))
        return counts @ self.vectors / max(1, len(ids))

    def scores(self, texts) -> np.ndarray:
        """Probability of label 1 for each text."""
        pooled = np.array([self.document_vector(t) for t in texts]).reshape(-1, self.vectors.shape[1])
        return self.probabilities(pooled)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        layer = np.tanh((pooled - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return layer @ self.out + self.out_bias

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -50, 50)))


def form_ids(text: str | None, forms: dict[str, int]) -> np.ndarray:
    """The form of each word: the word if known, else its last three characters."""
    words = (text or "").split()
    get, unknown = forms.get, forms[UNKNOWN]
    ids = np.fromiter((i if (i := get(w)) is not None else get(w[-3:], unknown) for w in words), np.int64, len(words))
    repeated = np.fromiter((a == b for a, b in zip(words, words[1:])), bool, max(0, len(words) - 1))
    ids[1:][repeated] = forms[REPEATED]
    return ids


def word_forms(texts: list[str], most: int) -> dict[str, int]:
    """Up to ``most`` frequent words and as many frequent endings."""
    words = Counter(w for t in texts for w in t.split())
    endings: Counter = Counter()
    for word, n in words.items():
        endings[word[-3:]] += n
    kept = [w for c in (endings, words) for w, n in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:most] if n > 1]
    return {form: i for i, form in enumerate(dict.fromkeys([UNKNOWN, REPEATED, *kept]))}


def context_vectors(sequences: list[np.ndarray], forms: int, size: int, window: int, seed: int) -> np.ndarray:
    """Random indexing: the summed index vectors of each form's neighbours, to unit length."""
    rng = np.random.default_rng(seed)
    index = rng.choice([-1.0, 0.0, 1.0], (forms, size), p=[0.1, 0.8, 0.1])
    vectors = np.zeros((forms, size))
    # A gap as wide as the window keeps texts apart.
    gap = np.full(window, -1)
    ids = np.concatenate([part for s in sequences for part in (s, gap)])
    for distance in range(1, window + 1):
        left, right = ids[:-distance], ids[distance:]
        both = (left >= 0) & (right >= 0)
        pairs, counts = np.unique(left[both] * forms + right[both], return_counts=True)
        a, b = pairs // forms, pairs % forms
        for column in range(size):
            vectors[:, column] += np.bincount(a, counts * index[b, column], forms)
            vectors[:, column] += np.bincount(b, counts * index[a, column], forms)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(
    texts: list[str | None],
    labels: list[int],
    size: int = 48,
    window: int = 2,
    most_forms: int = 6_000,
    hidden: int = 16,
    steps: int = 600,
    seed: int = 7,
) -> QualityModel:
    """Train on labelled texts; every fifth one only sets the temperature.

    With texts of one label only, or none, every score is that label's share
    among the texts (one half without texts), smoothed.
    """
    texts = [t or "" for t in texts]
    y = np.array(labels, float)
    forms = word_forms(texts, most_forms)
    sequences = [form_ids(t, forms) for t in texts]
    vectors = context_vectors(sequences or [np.empty(0, np.int64)], len(forms), size, window, seed)
    rng = np.random.default_rng(seed)
    model = QualityModel(
        forms, vectors, np.zeros(size), np.ones(size), rng.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), np.zeros(hidden), 0.0, 1.0
    )
    if len(set(labels)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        model.out_bias = float(np.log(share / (1 - share)))
        return model
    pooled = np.array([model.document_vector(t) for t in texts])
    learn = np.arange(len(y)) % 5 != 0
    model.mean, model.scale = pooled[learn].mean(0), pooled[learn].std(0) + 1e-6
    x, target = (pooled[learn] - model.mean) / model.scale, y[learn]
    weight = np.where(target == 1, 0.5 / max(target.mean(), 1e-9), 0.5 / max(1 - target.mean(), 1e-9))
    parts = [model.hidden, model.hidden_bias, model.out, np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, steps + 1):
        layer = np.tanh(x @ parts[0] + parts[1])
        error = weight * (1 / (1 + np.exp(-(layer @ parts[2] + parts[3]))) - target) / len(target)
        back = np.outer(error, parts[2]) * (1 - layer**2)
        slopes = [x.T @ back + 1e-4 * parts[0], back.sum(0), layer.T @ error + 1e-4 * parts[2], error.sum(keepdims=True)]
        for part, slope, (first, second) in zip(parts, slopes, moments):  # Adam
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            part -= 0.02 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model.out_bias = float(parts[3][0])
    logits, held = model.logits(pooled[~learn]), y[~learn]
    temperatures = np.geomspace(0.25, 8, 41)
    losses = [np.logaddexp(0, np.where(held == 1, -logits, logits) / t).mean() for t in temperatures]
    model.temperature = float(temperatures[int(np.argmin(losses))])
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_label: int = 1_000,
) -> QualityModel:
    """Fit on at most ``per_label`` labelled documents of each label.

    Only their whole texts reach the driver. Rows with a null key or label and
    repeated keys do not count twice.
    """
    chosen = bounded_sample(labels, key, per_label, label)
    sample = docs.select(key, text).join(F.broadcast(chosen), key).dropDuplicates([key])
    rows = sorted(sample.select(key, text, label).collect())
    return fit([r[1] for r in rows], [int(r[2]) for r in rows])


def quality_score(model: QualityModel, text: str = "text"):
    """Column with the probability that the text has label 1; null texts count as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return F.pandas_udf(score, "double")(F.col(text))
