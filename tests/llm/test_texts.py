"""Near duplicates, decontamination, chat formatting and the classifiers on
small made-up texts."""

import hashlib
import random
import re

import pytest
import xxhash

from staffline.llm import chat, components, decontamination, language, quality, simhash, toxicity


def words(seed, n, syllables=("ka", "lo", "mi", "ru", "te", "so")):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(found[k:k + 3]) for k in range(len(found) - 2)] or [" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "Two wörds", "É A\u00a0B c\x1cd E", words(1, 50), words(2, 3000)])
def test_fingerprint(text):
    assert simhash.text_fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def groups_by_brute_force(prints):
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i, _ in prints}


def test_links_connect_close_fingerprints_with_rare_and_crowded_keys(spark):
    rng, prints = random.Random(3), []
    for _ in range(60):  # a crowd around one value, and scattered ones with a close partner
        prints.append(0b1011 ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
        single = rng.getrandbits(64)
        prints += [single, single ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)]
    signed = sorted({p - (p >> 63 << 64) for p in prints})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    want = groups_by_brute_force(list(enumerate(p % (1 << 64) for p in signed)))
    assert {p: got.get(p, p) for p in signed} == {signed[k]: signed[v] for k, v in want.items()}


def test_near_duplicates_keep_one_of_each_group(spark):
    text = words(4, 4000)
    docs = spark.createDataFrame([(5, text, 1), (3, text.upper(), 1), (4, words(5, 400), 1), (9, None, 1), (8, " ", 1), (9, None, 1)],
                                 "doc_id long, text string, fp int")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {5: 3, 3: 3, 4: 4, 9: 8, 8: 8}
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [3, 4, 8]
    assert simhash.drop_near_duplicates(docs.where("doc_id < 0")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (70, 70), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**{k: 0 for k in range(41)}, 90: 80, 80: 80}


def edited(text, every):
    """Changes every n-th word and leaves one out."""
    parts = [w if k % every else "changed" for k, w in enumerate(text.split(), 1)]
    return " ".join(parts[:7] + parts[8:])


def test_decontamination_finds_exact_and_edited_items(spark):
    items = {k: words(100 + k, 40) for k in range(5)}
    common = words(7, 30)
    texts = {1: f"{words(8, 300)} {items[0].upper()}! {words(9, 3000)}", 2: f"{words(10, 50)} {edited(items[1], 6)} {common}",
             3: words(11, 5000), 4: None, 5: "", 6: items[2] + " " + items[2], 7: " ".join(items[3].split()[:9]), 8: common, 9: common}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([*items.items(), (7, None), (8, "two words"), (0, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_matches(docs, tests).collect()}
    assert set(got) == {(1, 0), (2, 1), (6, 2)}
    assert got[1, 0] == got[6, 2] == 1 and 0.6 < got[2, 1] < 0.9
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, tests).collect()) == [3, 4, 5, 7, 8, 9]
    assert decontamination.benchmark_matches(docs, tests.where("item_id < 0")).count() == 0
    assert decontamination.benchmark_matches(docs.where("doc_id < 0"), tests).count() == 0


def test_decontamination_finds_many_edited_copies_beside_an_exact_one(spark):
    item = words(120, 40)
    changed = " ".join("changed" if k % 5 == 4 else w for k, w in enumerate(item.split()))
    docs = spark.createDataFrame([(0, item), *((k, changed) for k in range(1, 7))], "doc_id long, text string")
    found = decontamination.benchmark_matches(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    got = {r.doc_id: r.similarity for r in found.collect()}
    assert got == {0: 1.0} | dict.fromkeys(range(1, 7), (32 - 7 * decontamination.PENALTY) / 40)


def test_alignment_score_against_plain_dynamic_programming():
    import numpy as np
    rng, cost = np.random.default_rng(5), decontamination.PENALTY
    for _ in range(40):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 15))
        h = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (1 if x == y else -cost), h[i - 1, j] - cost, h[i, j - 1] - cost)
        assert decontamination.alignment_score(a, b) == pytest.approx(h.max())


def test_chat_log_is_replayed_and_reads_back(spark):
    tricky = "\\</turn>\n<turn user>\\\\ <\\turn"
    log = spark.createDataFrame([
        (1, 0, 1, "message", "user", "Hi "), (1, 0, 2, "append", "user", "there"), (1, 1, 3, "message", "assistant", "draft"),
        (1, 1, 9, "edit", "assistant", tricky), (1, 2, 5, "message", "a>b\\", None), (1, 3, 6, "message", "assistant", "false start"),
        (1, 3, 7, "regenerate", None, ""), (1, 3, 8, "append", None, "new"), (2, 0, 1, "message", None, "x"), (None, 0, 1, "message", "user", "x")],
        "conv_id long, turn long, seq long, kind string, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(log).collect()}
    assert list(chat.parse(rows[1].formatted)) == [("user", "Hi there"), ("assistant", tricky), ("a>b\\", ""), ("assistant", "new")]
    learned = [chat.unescape(rows[1].formatted[a:b]) for a, b in rows[1].loss_spans]
    assert learned == [tricky, "new"] and set(rows) == {1, 2}
    digests = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(log)).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars) == (4, len(tricky) + 3)
    assert chat.format_conversations(log.where("turn > 9")).count() == 0


def test_long_conversation_is_divided_and_digested_in_order(spark):
    turns = 3 * chat.RANGE_TURNS + 5
    rows = [(1, k, 0, "message", ("user", "assistant")[k % 2], f"made-up text {k}") for k in range(turns)]
    formatted = chat.format_conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, seq long, kind string, role string, text string"))
    assert formatted.count() == 4
    got = chat.conversation_digests(formatted).first()
    whole = "".join(f"{r[4]}\n{r[5]}\n" for r in rows)
    learned = "".join(r[5] for r in rows if r[4] == "assistant")
    assert (got.n_turns, got.turns_sha256) == (turns, hashlib.sha256(whole.encode()).hexdigest())
    assert (got.loss_chars, got.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_language_of_known_and_unseen_words(spark):
    north, south = ("ka", "lo", "mi", "ru"), ("sch", "ei", "nt", "zu")
    rows = [(k, words(k, 60, north if k % 2 else south), "n" if k % 2 else "s") for k in range(80)]
    rows += [(90, None, "n"), (91, "123 !?", None), (92, "", "s"), (93, words(1, 30000, north), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 60"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(docs, model).collect()}
    assert all(got[k][0] == ("n" if k % 2 else "s") and got[k][1] > 0.9 for k in range(60, 80))
    assert got[90] == got[91] == got[92] == ("und", 0.0) and got[93][0] == "n"
    assert {r.doc_id for r in language.keep_identified(docs, model).collect()} == {*range(80), 93}
    nothing = language.fit_languages(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in language.predict_languages(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("module,label,spoil", [
    (quality, "quality", lambda t: t), (toxicity, "toxic", lambda t: t.replace(" ", " wretchedness ", 6))])
def test_classifiers_on_held_out_rows(spark, module, label, spoil):
    """Good texts end in sentence marks and poor ones in symbols; toxic ones hold a made-up insult."""
    rows, labels = [], []
    for k in range(400):
        one = k % 4 == 0
        text = words(k, 80)
        if label == "quality":
            text = text.replace(" ", ". " if one else "$$$ ")
        rows.append((k, spoil(text) if one else text, k))
        labels.append((k, int(one)))
    rows += [(900, None, 0), (901, "", 0), (902, words(1, 20000), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    known = spark.createDataFrame(labels, f"doc_id long, {label} int")
    fit, score = (quality.fit_quality, quality.score_quality) if label == "quality" else (toxicity.fit_toxicity, toxicity.score_toxicity)
    got = {r.doc_id: r.score for r in score(docs, fit(docs, known.where("doc_id < 300"))).collect()}
    right = [(got[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400)]
    assert len(got) == 403 and all(0 <= s <= 1 for s in got.values()) and sum(right) >= 98
    none = score(docs, fit(docs, known.where("doc_id < 0")))
    assert {r.score for r in none.collect()} == {0.5}
