"""Text quality by gradient-boosted trees over document statistics.

The trees are grown on histograms of a bounded sample of labelled documents
and flattened into arrays; scoring walks all trees for a batch of documents
at once, level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.tables import crc_bucket, keep_texts, labelled_sample, read_corpus

#: Labelled documents of each class that a model is fitted on at most (about).
SAMPLE_PER_CLASS = 6000
THRESHOLD = 0.3

STATISTICS = (
    "log_bytes", "log_words", "log_lines", "word_length", "word_length_spread", "longest_word", "upper", "lower",
    "digits", "spaces", "sentence_marks", "other_marks", "beyond_ascii", "distinct_words", "distinct_lines",
    "line_length", "letters_per_word", "marked_words", "capital_words",
)

_SETS = np.zeros((256, 8))
for _k, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                             b" \t\r\n\x0b\x0c", b".,;:'\"?-")):
    _SETS[list(_chars), _k] = 1
_SETS[33:127, 5] = 1 - _SETS[33:127, :5].sum(axis=1)
_SETS[128:, 6] = 1
_SETS[10, 7] = 1


def text_statistics(text: str | None) -> np.ndarray:
    """The values named in STATISTICS for one whole text; a null text counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return np.zeros(len(STATISTICS))
    upper, lower, digits, spaces, sentence, other, high, breaks = np.bincount(
        np.frombuffer(raw, np.uint8), minlength=256) @ _SETS / len(raw)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    lines = raw.split(b"\n")
    distinct = len(set(words))
    ends = np.frombuffer(b"".join([w[-1:] for w in words]), np.uint8)
    starts = np.frombuffer(b"".join([w[:1] for w in words]), np.uint8)
    return np.array([
        np.log1p(len(raw)), np.log1p(len(words)), np.log1p(len(lines)), sizes.mean(), sizes.std(),
        min(sizes.max(), 1000), upper, lower, digits, spaces, sentence, other, high, distinct / len(words),
        len(set(lines)) / len(lines), np.log1p(len(raw) / len(lines)),
        (upper + lower + high) * len(raw) / len(words), _SETS[ends, 5].mean(), _SETS[starts, 0].mean()])


@dataclass
class Trees:
    """Boosted trees as arrays with a row per tree and a column per node; node
    ``k`` has children ``2k + 1`` and ``2k + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.cut[trees, node])
        return 1 / (1 + np.exp(-self.base - self.value[trees, node].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 60, depth: int = 4,
              bins: int = 64, rate: float = 0.15, smooth: float = 1.0, least: float = 20.0) -> Trees:
    """Gradient-boosted trees for 0/1 labels ``y``, grown on ``bins`` histogram
    buckets per column.  ``least`` is the weight a leaf needs, ``smooth`` its prior."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    rate_1 = np.clip((weight * y).sum() / weight.sum(), 1e-4, 1 - 1e-4)
    base = float(np.log(rate_1 / (1 - rate_1)))
    out = np.full(len(y), base)
    inner, columns = 2 ** depth - 1, x.shape[1]
    feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, 2 * inner + 1))
    slots = binned + np.arange(columns) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-out))
        slope, bend = weight * (y - p), weight * p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * columns * bins + slots).ravel()
            shape = (width, columns, bins)
            g, h, w = (np.bincount(at, np.repeat(v, columns), np.prod(shape)).reshape(shape).cumsum(axis=2)
                       for v in (slope, bend, weight))
            gain = (g ** 2 / (h + smooth) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + smooth)
                    - g[..., -1:] ** 2 / (h[..., -1:] + smooth))
            gain[(w < least) | (w[..., -1:] - w < least)] = 0
            for k in range(width):
                c, b = np.unravel_index(gain[k].argmax(), gain[k].shape)
                if gain[k, c, b] > 1e-6 and b < len(cuts[c]):
                    feature[t, first + k], cut[t, first + k] = c, cuts[c][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > cut[t, node])
        g, h = (np.bincount(node, v, 2 * inner + 1) for v in (slope, bend))
        value[t] = rate * g / (h + smooth)
        out += value[t, node]
    return Trees(feature, cut, value, base, depth)


def statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the array ``x`` of each document's statistics."""
    kept = docs.select(*keep).schema

    def scan(batches):
        for batch in batches:
            x = [text_statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(x, pa.list_(pa.float64()))],
                                             [*keep, "x"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*keep, "text").mapInArrow(scan, f"{schema}, x array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Trees:
    """A quality model from documents and their ``quality`` labels.

    Only the statistics of a bounded sample reach the driver.  Without any
    label every text scores one half."""
    sample = statistics(labelled_sample(docs, labels, "quality", per_class), ["label", "weight"]).collect()
    if not sample:
        return Trees(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 3)), 0.0, 1)
    return fit_trees(np.array([r["x"] for r in sample]), np.array([r["label"] for r in sample], float),
                     np.array([r["weight"] for r in sample]) * len(sample) / sum(r["weight"] for r in sample))


def _scores(texts: list[str | None], model: Trees) -> np.ndarray:
    return model.score(np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS)))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id, score`` for every whole text, null and empty ones included."""
    def scan(batches):
        for batch in batches:
            score = _scores(batch.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, score double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from training."""
    return crc_bucket(doc_id, 5) == 0


def keep_good(docs: DataFrame, model: Trees, least: float = THRESHOLD) -> DataFrame:
    """``docs`` that score at least ``least``, with all their columns."""
    return keep_texts(docs, lambda texts: _scores(texts, model) >= least)


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality: ``doc_id, held_out, score, predicted``."""
    docs, labels = read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                             (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
