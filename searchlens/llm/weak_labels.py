"""A text quality classifier trained on the combined votes of heuristic labellers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from .common import without
from .hashing import mix, word_hashes
from .linear import fit_logistic

BUCKETS = 1 << 14
_CLASSES = np.zeros(256, np.uint64)
_CLASSES[97:123] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3
_CLASSES[[9, 10, 11, 12, 13, 32]] = 4
_CLASSES[128:] = 1
for _i, _c in enumerate(range(33, 127)):
    if not chr(_c).isalnum():
        _CLASSES[_c] = 5 + _i
# The classes of the signs that end sentences, of all punctuation, and of what an ordinary
# word is made of.
_STOPS = _CLASSES[[ord(c) for c in ".?"]].astype(np.int64)
_MARKS = _CLASSES[[ord(c) for c in ".,;:?'\"()-"]].astype(np.int64)
_ORDINARY = np.zeros(128, bool)
_ORDINARY[[1, 2, 4, *_CLASSES[[ord(c) for c in ".,;:?"]].astype(int)]] = True


def _byte_classes(text: str | None) -> np.ndarray:
    return _CLASSES[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]


def heuristic_votes(text: str | None) -> list[int]:
    """The labellers' votes on a whole text: 1 good, 0 bad, -1 no opinion."""
    classes = _byte_classes(text)
    words = word_hashes(text)
    n_words, n_bytes = len(words), max(len(classes), 1)
    counts = np.bincount(classes.astype(np.int64), minlength=128)
    letters, capitals, stops = counts[1] + counts[2], counts[2], counts[_STOPS].sum()
    symbols = counts[5:].sum() - counts[_MARKS].sum()
    in_word = classes != 4
    starts = np.flatnonzero(in_word & ~np.concatenate([[False], in_word[:-1]]))
    odd_signs = np.add.reduceat(~_ORDINARY[classes], starts) if n_words else starts
    plain = np.count_nonzero(odd_signs == 0) / max(n_words, 1)
    enough = n_words >= 30
    return [
        # Nearly all words are plain letters, or many are not.
        1 if plain >= 0.9 else 0 if plain < 0.8 else -1,
        # Sentences of ordinary length.
        int(n_words / 40 <= stops <= n_words / 3) if enough else -1,
        # Many different words; long texts repeat their frequent words more.
        int(len(np.unique(words)) >= 0.8 * n_words**0.85) if enough else -1,
        0 if symbols > 0.1 * n_words else -1,
        0 if capitals > 0.3 * letters else -1,
        0 if letters < 0.7 * n_bytes else -1,
    ]


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [",".join(map(str, heuristic_votes(t))) for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(votes, pa.string())], ["votes"])


@dataclass(frozen=True)
class LabelModel:
    """What expectation-maximisation found: the share of good texts and each labeller's habits.

    ``says_good[k, c]`` is the probability that labeller k, if it votes, votes good on a
    text of class c (0 bad, 1 good).
    """

    good_share: float
    says_good: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of votes."""
        odds = np.full(len(votes), np.log(self.good_share / (1 - self.good_share)))
        for k, (bad, good) in enumerate(self.says_good):
            odds += np.where(votes[:, k] == 1, np.log(good / bad), 0) + np.where(votes[:, k] == 0, np.log((1 - good) / (1 - bad)), 0)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, accuracy: float = 0.8, prior_share: float = 0.01,
                    tolerance: float = 1e-7, max_rounds: int = 10_000) -> LabelModel:
    """Estimate how accurate overlapping labellers are, without any true label.

    ``votes`` has a row per pattern and ``counts`` how many texts show it. Starts from
    labellers that are right with probability ``accuracy`` and runs until no posterior moves
    by more than ``tolerance``. Imagined votes of that accuracy, ``prior_share`` as many as
    there are texts, keep the two classes from trading places.
    """
    prior = np.array([1 - accuracy, accuracy])
    extra = 1 + prior_share * counts.sum()
    model = LabelModel(0.5, np.tile(prior, (votes.shape[1], 1)))
    good = model.posterior(votes)
    for _ in range(max_rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        said_good, said = weight @ (votes == 1), weight @ (votes >= 0)
        says_good = ((said_good.T + extra * prior) / (said.T + extra)).clip(1e-4, 1 - 1e-4)
        model = LabelModel(float((weight[1].sum() + extra) / (weight.sum() + 2 * extra)), says_good)
        last, good = good, model.posterior(votes)
        if np.abs(good - last).max(initial=0.0) <= tolerance:
            break
    return model


def shape_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of 1 to 4 character classes and their weights (root of their share).

    Letters, capitals, digits and white space are one class each, every other ASCII sign
    is its own, so the features describe how a text looks in any language. Two more
    buckets hold the share of words that repeat the word before and of words seen before.
    """
    classes = _byte_classes(text)
    counts, run = np.zeros(BUCKETS), np.zeros(len(classes) + 1, np.uint64)
    for n in range(1, min(4, len(classes)) + 1):
        run = run[: len(classes) - n + 1] * np.uint64(101) + classes[n - 1 :]
        counts += np.bincount((mix(run + np.uint64(n << 40)) % np.uint64(BUCKETS - 2)).astype(np.int64), minlength=BUCKETS)
    words = word_hashes(text)
    counts[-2] = np.count_nonzero(words[1:] == words[:-1]) * len(classes) / max(len(words), 1)
    # A long text repeats its frequent words, so the expected number grows with the length.
    fresh = len(np.unique(words)) / max(len(words), 1) ** 0.85
    counts[-1] = max(0.0, 1 - fresh) * len(classes)
    seen = np.flatnonzero(counts)
    return seen.astype(np.int32), np.sqrt(counts[seen] / max(len(classes), 1))


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over shape features, and the label model that taught it."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        cols, values = shape_features(text)
        total = float(values @ self.weights[cols]) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(docs: DataFrame, max_rows: int = 12_000, text_col: str = "text") -> QualityModel:
    """Learn text quality from ``docs`` alone: no labelled rows are needed.

    The votes of all texts are counted by pattern (at most 3 to the number of labellers),
    and expectation-maximisation over those counts gives each pattern's probability of a
    good text. A logistic regression then learns these from the shape features of a random
    sample of about ``max_rows`` texts (all, if fewer).
    """
    texts = docs.select(F.col(text_col).alias("text"))
    patterns = texts.mapInArrow(_vote, "votes string").groupBy("votes").count().toPandas()
    if patterns.empty:
        return QualityModel(LabelModel(0.5, np.empty((0, 2))), np.zeros(BUCKETS), 0.0)
    table = np.array([[int(v) for v in row.split(",")] for row in patterns["votes"]])
    counts = patterns["count"].to_numpy(np.float64)
    labels = fit_label_model(table, counts)

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lessons = batch["text"].to_pylist()
            good = labels.posterior(np.array([heuristic_votes(t) for t in lessons]).reshape(len(lessons), -1))
            found = [shape_features(t) for t in lessons]
            cols = pa.array([f[0] for f in found], pa.list_(pa.int32()))
            values = pa.array([f[1] for f in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(good, pa.float64()), cols, values], ["good", "cols", "values"])

    n = counts.sum()
    sample = texts.sample(fraction=max_rows / n, seed=0) if n > max_rows else texts
    taught = sample.mapInArrow(teach, "good double, cols array<int>, values array<double>").toPandas()
    sizes = taught["cols"].map(len).to_numpy()
    weights, intercept = fit_logistic(
        np.repeat(np.arange(len(taught)), sizes),
        np.concatenate([np.empty(0, np.int32), *taught["cols"]]).astype(np.int64),
        np.concatenate([np.empty(0), *taught["values"]]),
        taught["good"].to_numpy(np.float64),
        np.ones(len(taught)),
        BUCKETS,
    )
    return QualityModel(labels, weights, intercept)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) and ``good`` (quality of at least 0.5).

    NULL and empty texts have quality 0. Input columns of these names are replaced.
    """
    docs = without(docs, "quality", "good")
    at = docs.columns.index(text_col)
    added_fields = [StructField("quality", DoubleType()), StructField("good", BooleanType())]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(t) if t else 0.0 for t in batch.column(at).to_pylist()], np.float64)
            added = [pa.array(scores), pa.array(scores >= 0.5)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "quality", "good"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added_fields]))
