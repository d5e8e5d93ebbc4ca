"""Toxicity scores from character n-grams, weighted by how much each one tells."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .common import saved, without
from .hashing import mix
from .linear import fit_logistic

ORDERS = (3, 4, 5, 6)
BUCKETS = 1 << 20
# N-grams below this value of the chi-square test of independence are taken for noise.
CHI_SQUARE = 15.0


def char_ngrams(text: str | None) -> np.ndarray:
    """Buckets of all n-grams of the whole text, in lower case, with a space at either end."""
    chars = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    chars = np.where((chars >= 9) & (chars <= 13), np.uint64(32), chars) + np.uint64(1)
    found, run = [], np.zeros(len(chars) + 1, np.uint64)
    for n in range(1, max(ORDERS) + 1):
        if len(chars) < n:
            break
        run = run[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1 :]
        if n in ORDERS:
            found.append(mix(run + np.uint64(n)) & np.uint64(BUCKETS - 1))
    return np.concatenate(found).astype(np.int32) if found else np.empty(0, np.int32)


def distinct_where(grams: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The distinct n-grams among ``grams`` for which ``table`` is not 0."""
    return np.unique(grams[table[grams] != 0])


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per n-gram bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        total = float(self.weights[distinct_where(char_ngrams(text), self.weights)].sum()) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, how many texts and how many toxic texts hold each n-gram."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            grams = np.unique(char_ngrams(text))
            counts[0][grams] += 1
            if label:
                counts[1][grams] += 1
    seen = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(a) for a in (seen, counts[0][seen], counts[1][seen])], ["gram", "texts", "toxic"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, min_rows: int = 5, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the model on the texts of about ``max_rows`` labels drawn at random (all, if fewer).

    Every n-gram gets its naive Bayes log-count ratio r: how much more often toxic texts
    hold it than others. A logistic regression then weights the presence of each n-gram,
    scaled by r. N-grams seen in fewer than ``min_rows`` texts, or whose share of toxic
    texts may be chance, carry no weight. NULL labels and ids are left out; with one
    class only, or no rows, every text gets that class's smoothed share as its score.

    The drawn labels are sent to all tasks, which their bound allows; the texts stay where
    they are.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        id_col, (F.col(label_col) > 0).cast("int").alias("label")
    )
    n = known.count()
    drawn = known.sample(fraction=max_rows / n, seed=0) if n > max_rows else known
    sample = saved(
        docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col).select("label", "text"),
        "toxicity-sample",
    )
    n_all, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if n_toxic in (0, n_all):
        odds = (n_toxic + 0.5) / (n_all - n_toxic + 0.5)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(odds)))

    counts = sample.mapInArrow(_count, "gram long, texts long, toxic long").groupBy("gram").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    toxic_share = (F.col("toxic") + 1) / (n_toxic + 2)
    other_share = (F.col("texts") - F.col("toxic") + 1) / (n_all - n_toxic + 2)
    expected = F.col("texts") * (n_toxic / n_all)
    chi_square = (F.col("toxic") - expected) ** 2 / (expected * (1 - n_toxic / n_all))
    telling = (
        counts.where((F.col("texts") >= min_rows) & (chi_square >= CHI_SQUARE))
        .select("gram", F.log(toxic_share / other_share).alias("ratio"))
        .toPandas()
    )
    ratios = np.zeros(BUCKETS, np.float32)
    ratios[telling["gram"]] = telling["ratio"]

    def telling_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [distinct_where(char_ngrams(t), ratios) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(grams, pa.list_(pa.int32()))], ["label", "grams"])

    table = sample.mapInArrow(telling_grams, "label int, grams array<int>").toPandas()
    sizes = table["grams"].map(len).to_numpy()
    cols = np.concatenate([np.empty(0, np.int32), *table["grams"]]).astype(np.int32)
    labels = table["label"].to_numpy(np.float64)
    del table
    used = np.flatnonzero(np.bincount(cols, minlength=BUCKETS))
    place = np.zeros(BUCKETS, np.int32)
    place[used] = np.arange(len(used))
    at = place[cols]
    coef, intercept = fit_logistic(
        np.repeat(np.arange(len(labels), dtype=np.int32), sizes), at, ratios[cols], labels, np.ones(len(labels)), len(used)
    )
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = coef * ratios[used]
    return ToxicityModel(weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``: the probability, from 0 to 1, that the whole text is toxic.

    NULL and empty texts are scored like a text without any known n-gram. An input column
    called ``score`` is replaced.
    """
    docs = without(docs, "score")
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t) for t in batch.column(at).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
