"""Benchmark search against an alignment of all documents with all items."""

import random

import numpy as np
import pytest

from staffline.llm import decontamination as d

PHRASES = ["one of the", "at the end of the", "in the case of", "it is known that", "as well as the"]


def made_up_text(r, n):
    """Rare words between phrases that every text uses."""
    out = []
    while len(out) < n:
        out += r.choice(PHRASES).split() if r.random() < 0.5 else [f"w{r.randrange(400)}" for _ in range(r.randint(1, 6))]
    return out[:n]


def edited(r, words, share):
    out = []
    for w in words:
        kind = r.random() / share
        out += [w] if kind > 1 else [] if kind < .3 else [f"e{r.randrange(99)}"] if kind < .7 else [w, f"e{r.randrange(99)}"]
    return out


@pytest.mark.parametrize("seed", range(3))
def test_finds_what_an_all_pairs_alignment_finds(spark, seed):
    r = random.Random(seed)
    items = [(k // 2, made_up_text(r, r.randint(6, 40))) for k in range(40)]  # two texts for each id
    docs = []
    for k in range(120):
        words = made_up_text(r, r.randint(0, 150))
        if k % 2:
            words[len(words) // 2:len(words) // 2] = edited(r, r.choice(items)[1], r.choice([0.001, 0.1, 0.2, 0.35]))
        docs.append((k, words))

    def grams(words):
        return set(zip(words, words[1:], words[2:]))

    number = {w: k for k, w in enumerate({w for _, ws in items + docs for w in ws})}
    code = lambda words: np.array([number[w] for w in words], np.int64)
    want = {}
    for doc, there in docs:
        for item, words in items:
            if grams(words) & grams(there):
                score = d.alignment_score(code(words), code(there)) / len(words)
                if score >= d.SIMILARITY:
                    want[doc, item] = max(score, want.get((doc, item), 0))
    frame = spark.createDataFrame([(k, " ".join(w)) for k, w in docs], "doc_id long, text string").repartition(4)
    tests = spark.createDataFrame([(k, " ".join(w)) for k, w in items], "item_id long, text string")
    got = {(m.doc_id, m.item_id): m.similarity for m in d.benchmark_matches(frame, tests).collect()}
    assert len(want) > 40 and got == pytest.approx(want)
    clean = {m.doc_id for m in d.drop_contaminated(frame, tests).collect()}
    assert clean == {k for k, _ in docs} - {k for k, _ in want}


def test_documents_without_or_with_repeated_ids_are_judged_by_their_text(spark):
    item = "a made up question that nobody should have seen before the test"
    docs = spark.createDataFrame([(None, f"xx {item} yy", 1), (None, "clean", 2), (7, item, 3), (7, "clean too", 4), (8, None, 5)],
                                 "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([(1, item), (1, "the longer text of this repeated item " * 3), (2, "two words")], "item_id long, text string")
    assert sorted(r.item_id for r in d.drop_contaminated(docs, tests).collect()) == [2, 4, 5]
