"""Finding benchmark items, exact or edited, inside training documents.

The benchmark's word n-grams are counted over all documents.  A passage and an
item are joined through the rarest n-gram they share and, if they share enough
words to match, aligned word by word (Smith-Waterman), which tolerates changed,
missing and added words.  The benchmark is taken some hundred thousand words at
a time, each time against all documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.tables import keep_texts, read_corpus, small_batches, stored

GRAM_WORDS = 3
#: Benchmark words looked up at a time, about.
BLOCK_WORDS = 500_000
#: An n-gram that more items hold leads only to items with a telling word in the text.
COMMON_ITEMS = 8
#: An aligned passage counts from this share of the item's words on.
SIMILARITY = 0.5
#: What a changed, missing or added word costs; an equal word earns 1.
PENALTY = 0.25

# ASCII letters and digits stay, everything else below 128 separates words.
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """A text's words in lower case without ASCII punctuation."""
    return (text or "").lower().encode().translate(_SPACED).split()


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment of two sequences: equal words earn 1, every
    changed, missing or added word costs PENALTY."""
    steps = np.arange(len(passage) + 1) * PENALTY
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        reached = np.maximum(row - PENALTY, 0)
        np.maximum(reached[1:], row[:-1] + np.where(passage == word, 1, -PENALTY), out=reached[1:])
        row = np.maximum.accumulate(reached + steps) - steps  # words added in the passage
        best = max(best, float(row.max()))
    return best


class _Lookup:
    """The benchmark's words and n-grams, for finding them in documents.

    ``counts`` says how often the documents use each known n-gram; the rarest
    that a passage shares with an item is the seed that joins them."""

    def __init__(self, items: list[tuple[int, list[bytes]]], similarity: float):
        self.ids, self.items, self.similarity = [k for k, _ in items], [words for _, words in items], similarity
        self.words: dict[bytes, int] = {}
        holders = Counter(w for words in self.items for w in set(words))
        for w in holders:
            self.words[w] = len(self.words)
        self.numbered = [self.numbers(words) for words in self.items]
        places, self.wakes = defaultdict(list), defaultdict(list)
        for k, words in enumerate(self.items):
            for at, code in enumerate(self.codes(self.numbered[k]).tolist()):
                places[code].append((k, at))
            # A passage that matches an item shares this many of its words, so it
            # holds one of any larger rest: here of the words that fewest items have.
            needed = math.ceil(similarity * len(words))
            for w in set(sorted(words, key=lambda w: (holders[w], w))[:len(words) - needed + 1]):
                self.wakes[w].append(k)
        self.known = np.array(sorted(places), np.int64)
        self.places = [places[code] for code in self.known.tolist()]
        self.counts = np.zeros(len(self.known), np.int64)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))

    def codes(self, numbers: np.ndarray) -> np.ndarray:
        """A number for the n-gram at each position, -1 where it holds a foreign word."""
        n = len(numbers) - GRAM_WORDS + 1
        if n < 1:
            return np.zeros(0, np.int64)
        code, whole = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(GRAM_WORDS):
            part = numbers[k:k + n]
            code, whole = code * len(self.words) + part, whole & (part >= 0)
        return np.where(whole, code, -1)

    def seeds(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a text has known n-grams, and which."""
        codes = self.codes(numbers)
        at = np.flatnonzero(codes >= 0)
        if not len(at) or not len(self.known):
            return at[:0], at[:0]
        spot = np.minimum(np.searchsorted(self.known, codes[at]), len(self.known) - 1)
        found = self.known[spot] == codes[at]
        return at[found], spot[found]

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, str, float]]:
        """``(item id, first word, passage, similarity)`` of the passages of a text that match an item."""
        numbers = self.numbers(words)
        at, grams = self.seeds(numbers)
        awake, joined = None, set()
        for k in np.argsort(self.counts[grams], kind="stable").tolist():
            holders = self.places[grams[k]]
            if len(holders) > COMMON_ITEMS:  # a common phrase: only items that can match at all
                if awake is None:
                    awake = {i for w in set(words) & self.wakes.keys() for i in self.wakes[w]}
                holders = [h for h in holders if h[0] in awake]
            for item, place in holders:
                length, start = len(self.items[item]), int(at[k]) - place
                if (item, start) in joined:
                    continue  # through a rarer n-gram
                joined.add((item, start))
                # More added words than this would cost a match its similarity.
                added = math.ceil((1 - self.similarity) * length / PENALTY)
                first, last = max(0, start - added), start + length + added
                there = words[first:last]
                if (Counter(self.items[item]) & Counter(there)).total() >= self.similarity * length:  # else no use aligning
                    score = alignment_score(self.numbered[item], numbers[first:last]) / length
                    if score >= self.similarity:
                        yield self.ids[item], first, b" ".join(there).decode(), score


def _lookups(docs: DataFrame, benchmark: DataFrame, similarity: float) -> Iterator[_Lookup]:
    """The benchmark in blocks of bounded size, with its n-grams counted over all of ``docs``."""
    items = (benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
             .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct())
    words = items.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    blocks = max(1, math.ceil(words / BLOCK_WORDS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        lookup = _Lookup([(r["item_id"], plain_words(r["text"])) for r in rows], similarity)

        def count(batches, lookup=lookup):
            total = np.zeros(len(lookup.known), np.int64)
            for batch in small_batches(batches):
                for text in batch.column(0).to_pylist():
                    np.add.at(total, lookup.seeds(lookup.numbers(plain_words(text)))[1], 1)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])

        for r in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
            lookup.counts[r["gram"]] = r["n"]
        yield lookup


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, passage``: one row per document
    and benchmark item found in it, with the best matching passage.

    ``benchmark`` has ``item_id`` and ``text``; all texts of an item are searched for.
    Items of fewer than three words and null or empty texts match nothing.
    Documents that share an id count as one."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64()]
    parts = []
    for lookup in _lookups(docs, benchmark, similarity):
        def scan(batches, lookup=lookup):
            for batch in batches:
                rows = [(d, *m) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        for m in lookup.matches(plain_words(t))]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "item_id", "first_word", "passage", "similarity"])

        parts.append(stored(docs.mapInArrow(
            scan, "doc_id long, item_id long, first_word long, passage string, similarity double"), "benchmark_passages"))
    best = F.max_by(F.struct("first_word", "passage"), F.struct("similarity", -F.col("first_word"))).alias("best")
    return (reduce(DataFrame.union, parts).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), best)
            .select("doc_id", "item_id", "similarity", "best.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without those that hold a benchmark item.

    Each row is judged by its own text where it is read, so ids may be null or
    repeated and no text is shuffled."""
    for lookup in _lookups(docs, benchmark, similarity):
        docs = keep_texts(docs, lambda texts, lookup=lookup: [
            next(lookup.matches(plain_words(t)), None) is None for t in texts])
    return docs


def decontamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the passage."""
    return benchmark_matches(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
