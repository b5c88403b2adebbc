"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from staffline.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(os, key=lambda o: (-counts[o], o)) for w, os in near.items() if os}
    form = {w: o for w, o in best.items() if counts[o] >= 2 * counts[w]}
    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), counts[w], len(near[w]), counts[form[w]] if w in form else None) for w in counts}


@pytest.mark.parametrize("letters,seed", [("ab", 1), ("abcé", 2), ("abcdefghÿ", 3)])
def test_variants_equal_an_all_pairs_comparison(spark, letters, seed):
    made_up = random.Random(seed)
    words = {"".join(made_up.choice(letters) for _ in range(made_up.randint(5, 8))) for _ in range(400)}
    for w in list(words)[:150]:  # real variants among them
        k = made_up.randrange(len(w))
        words.add((w[:k] + w[k + 1:] if made_up.random() < .5 else w[:k] + made_up.choice(letters) + w[k:])[:12])
    counts = {w: made_up.choice([3, 3, 4, 9, 40, 500]) for w in words if len(w) >= 5}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    assert {tuple(r) for r in spelling_variants(frame).collect()} == plain_variants(counts)


def test_counts_whole_texts_and_odd_rows(spark):
    texts = [None, "", "123 _ !", "Colour COLOUR colour, Éclair éclair éclair tiny", "x" * 9 + " " + "colour " * 70_000,
             "colour-colours colours'colours"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = {r.word: r.n for r in word_counts(docs).collect()}
    assert got == {"colour": 70_004, "colours": 3}  # small and capital é differ
    assert word_counts(docs.limit(0)).count() == 0
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0


def test_crowded_state(spark):
    """Words that all share their first half and all differ in one letter."""
    words = [f"spel{chr(97 + k)}{chr(97 + j)}ing" for k in range(20) for j in range(20)]
    frame = spark.createDataFrame([(w, 3 + k) for k, w in enumerate(words)], "word string, n long")
    got = near_words(frame).collect()
    assert len(got) == 400 and all(r.n_near == 38 for r in got)
