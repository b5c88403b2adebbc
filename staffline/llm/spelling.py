"""Grouping spelling variants: words one edit apart, led by the commonest form.

Two words one letter apart share their first or their last half.  So each word
is dealt to the states of a vocabulary acceptor that its halves lead to, and
what follows from such a state is a small acceptor of its own.  There the
minimised acceptor is composed with a transducer that makes one edit, and with
the acceptor again; the accepted pairs are the near words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.tables import stored
from staffline.operators.hierarchy import follow_links

#: Letters a word is made of, after A-Z became small.
WORD = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form is at least so many times as frequent.
FORM_RATIO = 2
#: Words or states that a task remembers before it starts afresh.
REMEMBERED = 500_000


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often ``docs`` use each word in their whole ``text``, in any
    mixture of ASCII case.  Shorter and rarer words, and null texts, are left out."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        def flushed():
            long = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()),
                                               pa.array([n for _, n in long], pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(WORD.findall((text or "").encode().lower().decode()))
                if len(counts) > REMEMBERED:
                    yield flushed()
        yield flushed()

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class Acceptors:
    """Minimised acceptors of word lists; equal states are kept once, so what was
    found for one list serves all that end alike."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.both: dict[tuple[int, int], list[str]] = {}
        self.edited: dict[tuple[int, int], set[tuple[str, str]]] = {}

    def add(self, words: list[str]) -> int:
        """The state from which exactly ``words``, sorted and distinct, are accepted."""
        arcs = tuple((letter, self.add([w[1:] for w in rest]))
                     for letter, rest in groupby(words, itemgetter(slice(1))) if letter)
        state = (bool(words) and not words[0], arcs)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append((state[0], dict(arcs)))
        return self.numbers[state]

    def common(self, p: int, q: int) -> list[str]:
        """Words accepted from both states."""
        if (p, q) not in self.both:
            (p_ends, p_arcs), (q_ends, q_arcs) = self.states[p], self.states[q]
            self.both[p, q] = [""] * (p_ends and q_ends) + [
                a + w for a in p_arcs.keys() & q_arcs.keys() for w in self.common(p_arcs[a], q_arcs[a])]
        return self.both[p, q]

    def one_edit(self, p: int, q: int) -> set[tuple[str, str]]:
        """Pairs of a word from ``p`` and one from ``q`` that has one letter more or
        another letter: the paths through both and the one-edit transducer."""
        if (p, q) not in self.edited:
            p_arcs, q_arcs = self.states[p][1], self.states[q][1]
            found = {(w, b + w) for b, r in q_arcs.items() for w in self.common(p, r)}
            for a, s in p_arcs.items():
                for b, r in q_arcs.items():
                    if a == b:
                        found.update((a + x, a + y) for x, y in self.one_edit(s, r))
                    else:
                        found.update((a + w, b + w) for w in self.common(s, r))
            self.edited[p, q] = found
        return self.edited[p, q]


def _near_in_states(batches) -> Iterator[pa.RecordBatch]:
    """Per initial state and word with near words: how many, and the commonest."""
    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def batch(found):
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(
            (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["word", "n_near", "form_n", "form"])

    acceptors, found = Acceptors(), []
    for (backward, m, _), group in groupby(rows(), itemgetter(0, 1, 2)):
        words = {rest: (word, n) for *_, rest, word, n in group}
        short = sorted(r for r in words if len(r) == (m // 2 if backward else m - m // 2))
        near = {}
        for x, y in acceptors.one_edit(acceptors.add(short), acceptors.add(sorted(words))) if short and len(words) > 1 else ():
            if backward and y[1:] == x:
                continue  # x plus a last letter: these share their first half too
            near.setdefault(x, []).append(y)
            if len(y) > len(x):
                near.setdefault(y, []).append(x)
        for rest, others in near.items():
            n, form = min((-words[o][1], words[o][0]) for o in others)
            found.append((words[rest][0], len(others), -n, form))
        if len(found) > 10_000:
            yield batch(found)
            found = []
        if len(acceptors.states) > REMEMBERED:
            acceptors = Acceptors()
    yield batch(found)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` for all of ``words`` (``word, n``) that differ from
    others by one inserted, deleted or replaced letter: how many those are and the
    commonest of them, the first in code-point order if several are.

    A pair is looked for where its shorter word has ``half``: under its first
    half, or else under its last.  A state holds the words of two lengths with one
    half in common, however large the vocabulary is."""
    half = F.expr("m div 2")
    size = F.length("word")
    dealt = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("m"))
             .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
             .withColumn("at", F.when(F.col("backward"), size - F.col("m") + half).otherwise(half)))
    first, last = F.expr("left(word, at)"), F.expr("substring(word, at + 1)")
    states = dealt.select("backward", "m", F.when(F.col("backward"), last).otherwise(first).alias("half"),
                          F.when(F.col("backward"), F.reverse(first)).otherwise(last).alias("rest"), "word", "n")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return (states.repartition("backward", "m", "half").sortWithinPartitions("backward", "m", "half")
            .mapInArrow(_near_in_states, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")))


def spelling_variants(words: DataFrame, ratio: float = FORM_RATIO) -> DataFrame:
    """Each of ``words`` (``word, n``, each word once) with the form it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the commonest word
    one edit away if it is at least ``ratio`` times as frequent, else null; ``root``
    is where following forms ends, the word itself if it has none.  Null and
    empty words are left out."""
    words = stored(words.where("word <> ''").select("word", "n"), "vocabulary")
    is_form = F.col("form_n") >= ratio * F.col("n")
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "word_forms")
    roots = follow_links(formed.select(F.col("word").alias("node"), F.col("form").alias("next")))
    return (formed.join(roots.select(F.col("node").alias("word"), F.col("last").alias("root")), "word")
            .select("word", "form", "root", "n", "n_near", "form_n"))
