"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text, the other holds the same and the
vocabulary typical of toxic text.  Every window of a text, a word or a part of
a very long one, is compressed with both.  A window of the length of "worthless" that
toxic text compresses better by some bytes is compared with how often such
windows occur in toxic and in ordinary documents; that calibrates what each
difference in length is worth.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.tables import crc_bucket, labelled_sample, read_corpus
from staffline.llm.tokens import held_by_worker

#: Labelled documents of each class that a model is fitted on at most (about).
SAMPLE_PER_CLASS = 2000
ORDINARY_BYTES = 110_000
TOXIC_BYTES = 8_000
WINDOW = 30
MOST_SAVED = 15
THRESHOLD = 0.5
MEMORY_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")
# zstandard looks for no match in the last bytes of its input, so each window is
# followed by text that both dictionaries end in.
_TAIL = b"0123456789abcdefghijklmnopqrstuvwxyz=+*/"


def _words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


@dataclass
class ToxicityModel:
    """Two dictionaries, the worth of each (window length, bytes saved), and the
    weights that turn a text's windows into a probability."""

    ordinary: bytes
    toxic: bytes
    worth: np.ndarray
    weights: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


class _Windows:
    """Compresses a word's windows with both dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        import zstandard

        settings = zstandard.ZstdCompressionParameters(
            window_log=18, chain_log=17, hash_log=17, search_log=5, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.compress = []
        for content in (ordinary, toxic):
            kept = zstandard.ZstdCompressionDict(content + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            kept.precompute_compress(compression_params=settings)
            self.compress.append(zstandard.ZstdCompressor(dict_data=kept, compression_params=settings).compress)

    def cells(self, word: str) -> list[tuple[int, int]]:
        """``(length, bytes saved by the toxic dictionary)`` of each window."""
        raw, cells = word.encode(), []
        plain, toxic = self.compress
        for at in range(0, len(raw), WINDOW):
            window = raw[at:at + WINDOW]
            framed = b" " + window + b" " + _TAIL
            cells.append((len(window), max(0, min(len(plain(framed)) - len(toxic(framed)), MOST_SAVED))))
        return cells


class _Scorer(dict):
    """Maps a word to what its most telling window is worth."""

    def __init__(self, model: ToxicityModel):
        self.model, self.windows = model, _Windows(model.ordinary, model.toxic)

    def __missing__(self, word: str) -> float:
        value = self[word] = max(float(self.model.worth[c]) for c in self.windows.cells(word))
        return value

    def features(self, text: str | None) -> list[float]:
        words = _words(text)
        if len(self) > MEMORY_WORDS:
            self.clear()
        worth = np.fromiter(map(self.__getitem__, words), float, len(words)) if words else np.zeros(1)
        return [1.0, np.log1p(np.clip(worth - 0.8, 0, None).sum()), np.log1p((worth > 1.5).sum()),
                worth.max(), np.log1p(len(words)) / 10]


def _scorer(model: ToxicityModel) -> _Scorer:
    return held_by_worker(model.key, lambda: _Scorer(model))


def _ordinary_dictionary(texts: list[str]) -> bytes:
    """Content of a dictionary trained on short passages spread over ``texts``."""
    import zstandard

    passages = []
    for text in texts:
        raw = text.lower().encode()
        step = max(256, len(raw) // 3)
        passages += [raw[at:at + 256] for at in range(0, len(raw), step)]
    size = min(ORDINARY_BYTES, sum(map(len, passages)) // 10)
    try:
        return zstandard.train_dictionary(size, passages).as_bytes()[-size:]
    except (zstandard.ZstdError, ValueError):  # too little text to train on: take it as it is
        return b" ".join(passages)[:ORDINARY_BYTES]


def _typical_words(toxic: list[set[str]], ordinary: list[set[str]]) -> list[str]:
    """Words that toxic documents hold far more often than ordinary ones, the most telling last."""
    here, there = Counter(w for ws in toxic for w in ws), Counter(w for ws in ordinary for w in ws)
    worth = {w: np.log((n + 0.1) / (len(toxic) + 1) * (len(ordinary) + 1) / (there[w] + 0.5))
             for w, n in here.items() if n >= 4}
    return sorted((w for w, v in worth.items() if v > 2.5), key=lambda w: (here[w] * worth[w], w))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, smooth: float = 0.01) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's steps."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + smooth * np.eye(len(beta))
        beta += np.linalg.solve(bend, x.T @ (weight * (y - p)) - smooth * beta)
    return beta


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """A model from documents and their ``toxic`` labels, fitted on a bounded
    sample.  Without labels of both kinds every text scores the share of
    toxic labels, or one half if there is none."""
    sample = labelled_sample(docs, labels, "toxic", per_class).where(F.col("text").isNotNull()).collect()
    sample.sort(key=lambda r: r["doc_id"])
    y = np.array([r["label"] for r in sample], float)
    if len(set(y)) < 2:
        return ToxicityModel(b"", b"", np.zeros((WINDOW + 1, MOST_SAVED + 1)),
                             np.array([4.0 * (2 * y[0] - 1) if len(y) else 0.0, 0, 0, 0, 0]))
    words = [set(_words(r["text"])) for r in sample]
    typical = _typical_words([w for w, l in zip(words, y) if l], [w for w, l in zip(words, y) if not l])
    ordinary = _ordinary_dictionary([r["text"] for r in sample if not r["label"]])
    toxic = ordinary + "".join(f" {w} " for w in typical).encode()[-TOXIC_BYTES:]

    windows, cells = _Windows(ordinary, toxic), np.zeros((2, WINDOW + 1, MOST_SAVED + 1))
    found = {w: windows.cells(w) for w in set().union(*words)}
    for held, label in zip(words, y):
        for cell in {c for w in held for c in found[w]}:
            cells[int(label)][cell] += 1
    worth = np.log((cells[1] + 0.5) / (y.sum() + 1) * (len(y) - y.sum() + 1) / (cells[0] + 0.5))
    worth[:, 0] = 0  # nothing saved says nothing
    model = ToxicityModel(ordinary, toxic, worth, np.zeros(5))
    scorer = _Scorer(model)
    x = np.array([scorer.features(r["text"]) for r in sample])
    weight = np.array([r["weight"] for r in sample])
    model.weights = _logistic(x, y, weight * len(weight) / weight.sum())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every whole text; null and empty texts score like a text without words."""
    def scan(batches):
        scorer = _scorer(model)
        for batch in batches:
            x = np.array([scorer.features(t) for t in batch.column("text").to_pylist()]).reshape(-1, 5)
            score = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, score double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from training."""
    return crc_bucket(doc_id, 5) == 0


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``."""
    docs, labels = read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
