"""Token files, packing and sharding; all texts are made up."""

import array
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffline.llm import kd_shards, packing, token_files
from staffline.llm.tokens import WordEncoder, vocabulary_path

TEXTS = [None, "", " \n\t ", "Hello, world!! It's THE end.\nΑΣ ΟΔΟΣ H\u0331 e\u0301 É ß İ", "<|endoftext|> a<|ENDOFTEXT|>b",
         "naïve CAFÉ (résumé) 12,345.67 x²  東京 😀\u00a0end", "word " * 9000, "same", "same", "l'été don't WE'LL '' ,,; ..,"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(10 - k, t, 7, "x") for k, t in enumerate(TEXTS)],
                                 "doc_id long, text string, length int, shard string")


def ids_of(tokenizer, text):
    return array.array("I", tokenizer.encode(text or "", add_special_tokens=False).ids + [1]).tobytes()


def test_encoder_agrees_with_the_library(tokenizer):
    encoder = WordEncoder(vocabulary_path())
    for text in TEXTS:
        assert encoder.encode(text) + b"\1\0\0\0" == ids_of(tokenizer, text)


def test_token_files_round_trip(spark, docs, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, vocabulary_path())
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, reversed(TEXTS), strict=True):
        want = ids_of(tokenizer, text)
        assert array.array("I", row.tokens).tobytes() == want
        assert (row.start, row.n_tokens) == (start, len(want) // 4)
        start += row.n_tokens
    one = token_files.with_checksum(token_files.read_token_files(spark, path).where("doc_id = 7")).collect()
    assert [r.ids_crc32 for r in one] == [zlib.crc32(ids_of(tokenizer, TEXTS[3]))]


def test_packing_places_every_token_once(docs, tokenizer):
    packed = packing.pack_documents(docs, vocabulary_path(), capacity=64)
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        found.setdefault(r.doc_id, []).extend(r.tokens)
    assert {k: array.array("I", v).tobytes() for k, v in found.items()} == {
        10 - k: ids_of(tokenizer, t) for k, t in enumerate(TEXTS)}
    for row in packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("p")).collect():
        end = 0
        for offset, length in row.p:
            assert offset == end
            end += length
        assert end <= 64
    assert sum(len(r.tokens) for r in packing.packed_sequences(packed).collect()) == sum(map(len, found.values()))


@pytest.mark.parametrize("seed", range(6))
def test_plan_fills_sequences_well(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.geometric(0.02, 3000) + (rng.random(3000) < 0.1) * 60, 100)
    counts = np.bincount(lengths, minlength=101)
    plan = packing.plan_sequences(counts)
    repeats = {}
    for length, rows in plan.groupby("length"):
        ends = [*rows.first_rank[1:], counts[length]]
        assert rows.first_rank.iloc[0] == 0
        for r, end in zip(rows.itertuples(), ends):
            repeats.setdefault(r.first_bin, set()).add((end - r.first_rank) / r.per_bin)
    assert all(len(r) == 1 for r in repeats.values())  # all lengths of a filling repeat equally often
    size = plan.assign(size=plan.length * plan.per_bin).groupby("first_bin")["size"].sum()
    assert size.max() <= 100
    bins = sum(next(iter(r)) for r in repeats.values())
    assert bins <= np.ceil(lengths.sum() / 100) * 1.02 + 1


def test_two_smaller_pieces_replace_one_that_leaves_a_gap():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2  # greedy: 6 + 3 leaves a gap of 1, which 2 + 2 fill
    plan = packing.plan_sequences(counts)
    assert sorted(plan[plan.first_bin == 0][["length", "per_bin"]].itertuples(index=False, name=None)) == [(2, 2), (6, 1)]


def test_shards_have_near_equal_bytes_and_keep_copies(spark):
    rng = np.random.default_rng(1)
    rows = [(k, int(w), int(c)) for k, (w, c) in enumerate(zip(rng.integers(1, 400, 3000), rng.integers(0, 900, 3000)))]
    rows += [(3000 + k, 200, 5) for k in range(1500)]  # a third of the rows are equal
    points = spark.createDataFrame(rows, "id long, weight long, content long")
    target = sum(r[1] for r in rows) / 7.4  # eight leaves reach it, seven don't
    placed = kd_shards.with_slots(kd_shards.kd_tree_shards(points, ["weight", "content"], target), "shard", "id").toPandas()
    sizes = placed.groupby("shard").weight.sum()
    assert len(placed) == 4500 and placed.id.is_unique and len(sizes) == 8
    assert sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert sizes.max() <= target
    for _, group in placed.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))


def test_cells_are_cut_only_as_far_as_the_target_asks(spark):
    points = spark.createDataFrame([(k, 10, k % 7) for k in range(60)], "id long, weight long, content long")
    for target, shards in ((10_000, 1), (600, 1), (599, 2), (200, 3), (10, 60)):
        placed = kd_shards.kd_tree_shards(points, ["weight", "content"], target)
        assert {r["n"] for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()} == {60 // shards}


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("doc_id < 0")
    token_files.write_token_files(none, str(tmp_path / "none"), vocabulary_path())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert packing.pack_documents(none, vocabulary_path()).count() == 0
    points = spark.createDataFrame([], "id long, weight long, content long")
    assert kd_shards.kd_tree_shards(points, ["weight", "content"], 100).count() == 0
