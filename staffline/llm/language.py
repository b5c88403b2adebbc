"""Language identification by words first, then by ever shorter letter n-grams.

A word seen in training adds its log frequency in every language.  An unseen
word is looked up by its five-letter pieces, then four-letter pieces and so
on, until some length has pieces that training saw; it adds their mean.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.tables import crc_bucket, hash_fraction, keep_texts, read_corpus, stored
from staffline.llm.tokens import held_by_worker

#: Training documents per language, words and n-grams kept: these bound the model.
TRAINING_DOCS = 400
MODEL_WORDS = 60_000
MODEL_GRAMS = 120_000
LONGEST_GRAM = 5
UNKNOWN = "und"
MEMORY_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies per language: ``table[row]`` for the words and n-grams in
    ``words`` and ``grams``."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


class _Scorer(dict):
    """Maps a word to its row in ``scores``, learning unseen words as they come."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.start()

    def start(self) -> None:
        self.clear()
        self.update(self.model.words)
        self.scores = np.zeros((len(self) + MEMORY_WORDS + 1, len(self.model.languages)), np.float32)
        self.scores[:len(self.model.table)] = self.model.table[:len(self.scores)]
        self.used = len(self.model.words)

    def __missing__(self, word: str) -> int:
        known = self.model.grams.get
        row, self.used = self.used, self.used + 1
        if row >= len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = 0
        padded = f"^{word}$"
        for n in range(LONGEST_GRAM, 0, -1):
            rows = [r for r in map(known, [padded[k:k + n] for k in range(len(padded) - n + 1)]) if r is not None]
            if rows:
                self.scores[row] = self.model.table[rows].mean(axis=0)
                break
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall(text.lower()) if text else []
        if not words or not any(map(str.isalpha, text)):  # a fraction or a raised digit is no letter
            return UNKNOWN, 0.0
        if self.used > len(self.model.words) + MEMORY_WORDS:
            self.start()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.scores[rows].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def _scorer(model: LanguageModel) -> _Scorer:
    return held_by_worker(model.key, lambda: _Scorer(model))


def _log_frequencies(counts: DataFrame, key: str, languages: list[str], keep: int) -> tuple[list[str], np.ndarray]:
    """The ``keep`` most frequent keys and their smoothed log share in each language."""
    sums = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{k}") for k, x in enumerate(languages)]
    table = stored(counts.groupBy(key).agg(F.sum("n").alias("all"), *sums), "language_counts")
    totals = np.array(table.agg(*[F.sum(f"n{k}") for k in range(len(languages))]).first(), float)
    top = table.orderBy(F.desc("all"), key).limit(keep).collect()
    seen = np.array([r[2:] for r in top], float).reshape(-1, len(languages))
    return [r[0] for r in top], np.log((seen + 0.1) / (totals + 0.1 * max(len(top), 1)))


def fit_languages(docs: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """A model from the ``text`` and ``lang`` of ``docs``.

    Of each language it reads about ``docs_per_language`` documents, picked by a
    hash of their id, so the model has the same size for any corpus.  Rows
    without text or language are left out; without any others the model knows
    no language."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, docs_per_language / sizes[name])).otherwise(share)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word")
    counts = stored(usable.where(hash_fraction(F.col("doc_id")) < share).select("lang", word)
                    .groupBy("lang", "word").agg(F.count("*").alias("n")), "language_words")
    words, word_scores = _log_frequencies(counts, "word", languages, MODEL_WORDS)
    pieces = F.expr(f"""explode(flatten(transform(sequence(1, {LONGEST_GRAM}), n ->
        transform(sequence(1, greatest(length(padded) - n + 1, 1)), at -> substring(padded, at, n)))))""")
    grams = (counts.select("lang", "n", F.concat(F.lit("^"), "word", F.lit("$")).alias("padded"))
             .select("lang", "n", pieces.alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    pieces, piece_scores = _log_frequencies(grams, "gram", languages, MODEL_GRAMS)
    return LanguageModel(languages, {w: k for k, w in enumerate(words)},
                         {g: len(words) + k for k, g in enumerate(pieces)},
                         np.concatenate([word_scores, piece_scores]).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document's whole text.

    ``score`` is the chosen language's probability among those learned.  A text
    that is null or has no letter gets ``und`` and 0; ties go to the language
    that comes first in the alphabet."""
    def scan(batches):
        scorer = _scorer(model)
        for batch in batches:
            found = [scorer.predict(t) if model.languages else (UNKNOWN, 0.0) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, lang_pred string, score double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on it."""
    return crc_bucket(doc_id, 4) == 2


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """``docs`` whose text is recognisably in one of the learned languages, with all
    their columns; none if the model knows no language."""
    def good(text):
        language, score = _scorer(model).predict(text) if model.languages else (UNKNOWN, 0.0)
        return language != UNKNOWN and score >= least

    return keep_texts(docs, lambda texts: [good(t) for t in texts])


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document: ``doc_id, held_out, lang_pred, score``."""
    docs = read_corpus(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
