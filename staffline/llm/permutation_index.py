"""Nearest neighbours by inner product with a permutation index.

Every vector is described by its nearest pivots in order.  An inverted file
lists, for each pivot, the vectors that have it among their nearest and at
which place.  Vectors whose pivots come in nearly the order of the query's (a
small footrule distance) are candidates, and the best of them by exact inner
product are the answer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.tables import hash_fraction, read_corpus, stored

PIVOTS = 512              # vectors sampled as pivots
PREFIX = 64               # nearest pivots kept per vector
BLOCK_ROWS = 8192         # vectors searched together, about
QUERY_ROWS = 20_000       # queries sent to the index at a time, about
CANDIDATE_SHARE = 0.15    # part of a block that is scored exactly for a query
LEAST_CANDIDATES = 500


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared: not null, not
    empty or all zero, only finite components, and of the most frequent length."""
    x = F.col("embedding")
    sound = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding")).where(
        F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0))
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (common["n"] if common else 0))


def _nearest_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :PREFIX]


def _same_length(x: np.ndarray, longest: float) -> np.ndarray:
    """``x`` with one more component that gives every vector the length
    ``longest``: the nearest to a query are then those with the largest product."""
    rest = np.sqrt(np.maximum(longest ** 2 - (x ** 2).sum(axis=1, keepdims=True), 0))
    return np.hstack([x, rest]) / longest


def _rows(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; of rows with one id, one counts."""
    frame = frame.drop_duplicates("vec_id").sort_values("vec_id")
    return frame["vec_id"].to_numpy(), np.stack(frame["embedding"].to_list()).astype(float)


def build_index(vectors: DataFrame) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Stored blocks of vectors, their inverted files, and the pivots.

    ``vectors`` comes from :func:`usable_vectors`.  The inverted files have a row
    per block and pivot with the listed ``vec_ids`` and their ``places``."""
    total = vectors.count()
    blocks = max(1, math.ceil(total / BLOCK_ROWS))
    blocked = stored(vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), "vector_blocks")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))
    longest = blocked.agg(F.max(norm)).first()[0] or 1.0
    sample = (blocked.where(hash_fraction(F.col("vec_id"), F.lit("pivot")) <= 4 * PIVOTS / max(total, 1))
              .orderBy(F.xxhash64("vec_id", F.lit("order"))).limit(PIVOTS).collect())
    pivots = _same_length(np.array([r["embedding"] for r in sample]), longest) if sample else np.zeros((0, 1))

    def post(frame: pd.DataFrame) -> pd.DataFrame:
        ids, x = _rows(frame)
        nearest = _nearest_pivots(_same_length(x, longest), pivots)
        order = np.argsort(nearest.ravel(), kind="stable")
        row, place = np.divmod(order, nearest.shape[1])
        used, first = np.unique(nearest.ravel()[order], return_index=True)
        return pd.DataFrame({"block": frame["block"].iloc[0], "pivot": used,
                             "vec_ids": np.split(ids[row], first[1:]), "places": np.split(place, first[1:])})

    files = blocked.groupBy("block").applyInPandas(post, "block int, pivot int, vec_ids array<long>, places array<int>")
    return blocked, stored(files, "inverted_files"), pivots


def _searcher(query_ids: np.ndarray, q: np.ndarray, pivots: np.ndarray, k: int):
    """Answers the queries from one block: its inverted files and its vectors."""
    query_pivots = _nearest_pivots(np.hstack([q, np.zeros((len(q), 1))]), pivots)

    def search(lists: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        ids, x = _rows(members)
        depth = query_pivots.shape[1]
        listed = {p: (np.searchsorted(ids, v), depth - np.asarray(at))
                  for p, v, at in zip(lists["pivot"], lists["vec_ids"], lists["places"])}
        # Equal vectors are one candidate; the first of them stand for all.
        _, first, group = np.unique(x, axis=0, return_index=True, return_inverse=True)
        by_group = np.argsort(group, kind="stable")
        leading = np.empty(len(ids), bool)
        leading[by_group] = np.arange(len(ids)) - np.searchsorted(group[by_group], group[by_group]) <= k
        many = min(len(first), max(LEAST_CANDIDATES, math.ceil(CANDIDATE_SHARE * len(first))) + 1)
        out = []
        for query_id, vector, near in zip(query_ids, q, query_pivots):
            # A shared pivot lowers the footrule distance by twice what is
            # left of the list after its later place.
            closeness = np.zeros(len(ids), np.int64)
            for place, pivot in enumerate(near):
                if pivot in listed:
                    rows, rest = listed[pivot]
                    closeness[rows] += np.minimum(rest, depth - place)
            near_groups = np.zeros(len(first), bool)
            near_groups[np.argpartition(first - closeness[first] * len(ids), many - 1)[:many]] = True
            near_rows = np.flatnonzero(near_groups[group] & leading & (ids != query_id))
            score = (x[near_rows] * vector).sum(axis=1)  # equal vectors score equal to the last bit
            best = np.argsort(-score, kind="stable")[:k]
            out.append((np.full(len(best), query_id), ids[near_rows[best]], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return search


def search_index(queries: DataFrame, index: tuple[DataFrame, DataFrame, np.ndarray], k: int) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query except the query itself:
    ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id.

    Queries are taken some thousands at a time, each time against all blocks."""
    blocked, files, pivots = index
    spark, parts = blocked.sparkSession, max(1, math.ceil(queries.count() / QUERY_ROWS))
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    for part in range(parts):
        batch = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toPandas()
        if batch.empty or not len(pivots):
            continue
        found = found.union(files.groupBy("block").cogroup(blocked.groupBy("block"))
                            .applyInPandas(_searcher(*_rows(batch), pivots, k), "query_id long, vec_id long, score double"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, base_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of every vector whose id is divisible by ``every``."""
    vectors = usable_vectors(read_corpus(spark, base_dir, "embeddings"))
    index = build_index(vectors)
    return search_index(index[0].where(F.col("vec_id") % every == 0), index, k)
