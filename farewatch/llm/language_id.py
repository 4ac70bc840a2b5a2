"""Label the language of words in mixed-language texts with a linear-chain CRF.

A word's features are its affixes, its character trigrams and, for frequent
words, the word itself. Their weights and the transitions between the languages
of adjoining words are learned together; forward-backward gives every word's
language probabilities, and a text's language is the one with the highest mean.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.shared import bounded_sample

#: Language of texts without a letter.
UNDETERMINED = "und"
#: Words labelled in one go, and words remembered with their scores.
BATCH_WORDS = 400_000
REMEMBERED = 400_000


def features(word: str) -> list[str]:
    """Prefixes and suffixes of up to three characters, trigrams, and the word."""
    return [
        *(f"^{word[:n]}" for n in (1, 2, 3)),
        *(f"{word[-n:]}$" for n in (1, 2, 3)),
        *(word[i : i + 3] for i in range(1, len(word) - 3)),
        f"={word}",
    ]


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


class Packed:
    """Sequences laid out step by step, longest first, so that a step is one slice."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        sizes = lengths[self.order]
        steps = int(sizes[0]) if len(sizes) else 0
        self.active = np.searchsorted(-sizes, -np.arange(steps), side="left")
        self.start = np.concatenate([[0], np.cumsum(self.active)]).astype(np.int64)
        # Where each word of the sequences, one after the other, is laid.
        rank = np.empty(len(lengths), np.int64)
        rank[self.order] = np.arange(len(lengths))
        begin = np.cumsum(lengths) - lengths
        step = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
        self.place = self.start[step] + np.repeat(rank, lengths)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, packed: Packed) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each laid-out word, and expected transition counts."""
    weight = np.exp(scores - scores.max(axis=1, keepdims=True))
    step_weight = np.exp(transitions)
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    slices = [slice(a, a + n) for a, n in zip(packed.start.tolist(), packed.active.tolist())]
    for t, now in enumerate(slices):
        here = weight[now]
        if t:
            before = slices[t - 1].start
            here = here * (ahead[before : before + len(here)] @ step_weight)
        total = here.sum(axis=1, keepdims=True)
        ahead[now] = here / total
        weight[now] /= total  # from here on, scaled like the forward values
    expected = np.zeros_like(transitions)
    for t in range(len(slices) - 1, 0, -1):
        now, before = slices[t], slices[t - 1].start
        after = weight[now] * back[now]
        n = len(after)
        back[before : before + n] = after @ step_weight.T
        expected += ahead[before : before + n].T @ after
    marginals = ahead * back
    return marginals / marginals.sum(axis=1, keepdims=True), expected * step_weight


@dataclass
class LanguageModel:
    """Feature weights per language and transitions between languages."""

    languages: list[str]
    ids: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    rows: dict[str, int] = field(default_factory=dict)
    #: Language scores of the words in ``rows``, and whether they have a letter.
    table: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))

    def __getstate__(self):
        return {**self.__dict__, "rows": {}, "table": np.empty((0, 0))}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's score per language, and in the last column 1 if it has a letter."""
        new = set(words).difference(self.rows)
        if new or not len(self.table):
            if len(self.rows) + len(new) >= len(self.table):
                # The table holds what is remembered, or a longer text's words.
                self.rows, new = {}, set(words)
                self.table = np.empty((max(REMEMBERED, len(new)), len(self.languages) + 1), np.float32)
            first = len(self.rows)
            get, known, letters = self.ids.get, [], []
            for row, word in enumerate(new, first):
                self.rows[word] = row
                letters.append(has_letter(word))
                known.append([i for f in features(word) if (i := get(f)) is not None] if letters[-1] else [])
            owner = np.repeat(np.arange(len(known)), [len(k) for k in known])
            flat = np.fromiter(chain.from_iterable(known), np.int64, len(owner))
            rows = slice(first, len(self.rows))
            for k in range(len(self.languages)):
                self.table[rows, k] = np.bincount(owner, self.weights[flat, k], len(known))
            self.table[rows, -1] = letters
        return self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def label_texts(self, texts) -> Iterator[tuple[str, float]]:
        """(language, mean probability) of each text, in order."""
        scores, lengths, total = [], [], 0
        for text in texts:
            words = words_of(text)
            scores.append(self.word_scores(words))
            lengths.append(len(words))
            total += len(words)
            if total >= BATCH_WORDS:
                yield from self._label(scores, lengths)
                scores, lengths, total = [], [], 0
        yield from self._label(scores, lengths)

    def _label(self, scores: list[np.ndarray], lengths: list[int]) -> Iterator[tuple[str, float]]:
        if not lengths:
            return
        sizes = np.array(lengths, np.int64)
        packed = Packed(sizes)
        rows = np.concatenate(scores).astype(np.float64)
        laid = np.empty((len(rows), len(self.languages)))
        laid[packed.place] = rows[:, :-1]
        marginals = forward_backward(laid, self.transitions, packed)[0][packed.place] if len(rows) else laid
        letters = rows[:, -1:]
        sums = np.concatenate([np.zeros((1, laid.shape[1] + 1)), np.cumsum(np.hstack([marginals * letters, letters]), axis=0)])
        ends = np.cumsum(sizes)
        for total in sums[ends] - sums[ends - sizes]:
            if total[-1] < 0.5 or not self.languages:
                yield UNDETERMINED, 0.0
            else:
                best = int(total[:-1].argmax())
                yield self.languages[best], float(np.clip(total[best] / total[-1], 0, 1))


def word_shares(sizes: dict[int, int], most_words: int) -> dict[int, int]:
    """``most_words`` dealt evenly to the languages; what small ones leave goes to the others."""
    shares = {}
    for place, label in enumerate(sorted(sizes, key=sizes.get)):
        shares[label] = min(sizes[label], most_words // (len(sizes) - place))
        most_words -= shares[label]
    return shares


def mixed_sequences(texts: list[str], labels: list[int], words: int, most_words: int, seed: int) -> tuple[list[list[str]], np.ndarray]:
    """Training sequences of ``words`` words that switch between the texts' languages.

    Runs of 5 to 25 words are taken from the texts in turn and set side by side
    in random order, which shows the model how languages follow each other. Of a
    language with more words than its share of ``most_words``, every text gives one
    run, then every text a second one, and so on.
    """
    rng = np.random.default_rng(seed)
    runs, sizes = [], Counter()
    for text, label in zip(texts, labels):
        own, start, cuts = words_of(text), 0, []
        while start < len(own):
            size = int(rng.integers(5, 26))
            cuts.append(own[start : start + size])
            start += size
        sizes[label] += len(own)
        runs += [(turn, cut, label) for turn, cut in zip(rng.permutation(len(cuts)).tolist(), cuts)]
    rng.shuffle(runs)
    left, chosen = word_shares(sizes, most_words), []
    for _, cut, label in sorted(runs, key=lambda run: run[0]):
        if left[label] > 0:
            chosen.append((cut[: left[label]], label))
            left[label] -= len(cut)
    runs = chosen
    rng.shuffle(runs)
    flat = [w for run, _ in runs for w in run]
    flat_labels = np.array([label for run, label in runs for _ in run], np.int64)
    full = len(flat) // words
    return [flat[i * words : (i + 1) * words] for i in range(full)], flat_labels[: full * words].reshape(full, words)


def fit(
    texts: list[str],
    languages: list[str],
    steps: int = 40,
    sequence_words: int = 50,
    most_features: int = 30_000,
    most_words: int = 150_000,
    seed: int = 11,
) -> LanguageModel:
    """Maximum-likelihood training on at most ``most_words`` words of texts of known language."""
    names = sorted(set(languages))
    model = LanguageModel(names, {}, np.zeros((0, len(names))), np.zeros((len(names), len(names))))
    sequences, labels = mixed_sequences(texts, [names.index(x) for x in languages], sequence_words, most_words, seed)
    if not sequences:
        return model
    # Laid out step by step: the first words of all sequences, the second, ...
    words = [s[t] for t in range(sequence_words) for s in sequences]
    target = labels.T.reshape(-1)
    counts = Counter(f for w in words if has_letter(w) for f in features(w))
    model.ids = {f: i for i, (f, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:most_features]) if n > 2}
    used = [[i for f in features(w) if (i := model.ids.get(f)) is not None] if has_letter(w) else [] for w in words]
    flat = np.array([i for u in used for i in u], np.int64)
    owner = np.repeat(np.arange(len(words)), [len(u) for u in used])
    truth = np.eye(len(names))[target]
    moves = np.zeros_like(model.transitions)
    np.add.at(moves, (labels[:, :-1].reshape(-1), labels[:, 1:].reshape(-1)), 1)
    packed = Packed(np.full(len(sequences), sequence_words))
    weights, transitions = np.zeros((max(1, len(model.ids)), len(names))), model.transitions
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(steps):  # AdaGrad
        scores = np.stack([np.bincount(owner, weights[flat, k], len(words)) for k in range(len(names))], axis=1)
        marginals, expected = forward_backward(scores, transitions, packed)
        error = (truth - marginals) / len(words)
        slope = np.stack([np.bincount(flat, error[owner, k], len(weights)) for k in range(len(names))], axis=1) - 1e-7 * weights
        move_slope = (moves - expected) / len(words) - 1e-5 * transitions
        squares += slope**2
        move_squares += move_slope**2
        weights += 0.2 * slope / np.sqrt(squares)
        transitions += 0.2 * move_slope / np.sqrt(move_squares)
    model.weights = weights
    return model


def train(
    docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = 300
) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each language.

    Of their words, 150,000 at most are used (``most_words`` of ``fit``), dealt evenly
    to the languages and spread over each one's documents.
    Only their whole texts reach the driver; rows with a null key, text or
    language are not used.
    """
    chosen = bounded_sample(docs.where(F.col(text).isNotNull()), key, per_language, language)
    sample = docs.select(key, text).join(F.broadcast(chosen), key).dropDuplicates([key])
    rows = sorted(sample.select(key, F.coalesce(text, F.lit("")), language).collect())
    return fit([r[1] for r in rows], [r[2] for r in rows])


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its mean word probability (0 to 1).

    Null texts and texts without a letter, or a model without languages, give
    ``und`` with score 0. Columns of those two names are replaced.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(model.label_texts(texts)), columns=["lang_pred", "score"])

    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col(text))
    others = [c for c in docs.columns if c not in ("lang_pred", "score", "_language")]
    return docs.withColumn("_language", found).select(*others, "_language.*")
