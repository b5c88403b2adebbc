"""Exact nearest neighbours within groups, for features with many distinct values.

Branch and bound over leaves: rows near each other in feature space are stored
together in leaves of a few hundred, each with the box its features fill.  A
leaf's own rows give every one of them k neighbours to beat; other leaves of the
group are looked into only if their box is no farther away than that, the
nearest first.  The distance of two rows counts the features both have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.session import stored

LEAF_ROWS = 256
#: Steps that each feature's range is cut into for ordering rows, as a power of two.
ORDER_BITS = 10
#: Distances are sums of squares times this over the shared features, so whole for one to four.
SCALE = 12
FAR = np.iinfo(np.int64).max

_LEAF = ("leaf long, peer_group long, mask int, low array<long>, high array<long>, reach long, "
         "ids array<long>, points array<long>, amounts array<long>")


def _curve(features: list[str], spans: dict[str, tuple[int, int]]) -> Column:
    """A row's place on a curve that keeps close rows together (bits interleaved)."""
    place = F.lit(0).cast("long")
    for k, name in enumerate(features):
        low, high = spans[name]
        step = F.floor(F.coalesce(F.col(name) - low, F.lit(0)) * ((1 << ORDER_BITS) - 1) / max(1, high - low)).cast("long")
        for bit in range(ORDER_BITS):
            place = place + F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(features) + k)
    return place


def _distances(a: np.ndarray, b: np.ndarray, shared: int) -> np.ndarray:
    """Scaled distances of all rows of ``a`` to all of ``b`` over the features in ``shared``."""
    columns = [k for k in range(a.shape[1]) if shared >> k & 1]
    total = np.zeros((len(a), len(b)), np.int64)
    for k in columns:
        total += (a[:, k, None] - b[None, :, k]) ** 2
    return total * (SCALE // len(columns))


class _Nearest:
    """The k nearest rows found so far for each row of a leaf: distance, id, amount."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.far, self.who, self.amount = (np.full((len(ids), k), v, np.int64) for v in (FAR, FAR, 0))

    def meet(self, far: np.ndarray, ids: np.ndarray, amounts: np.ndarray) -> None:
        far = np.where(self.ids[:, None] == ids[None, :], FAR, far)  # no row is its own neighbour
        far = np.hstack([self.far, far])
        who = np.hstack([self.who, np.broadcast_to(ids, (len(self.ids), len(ids)))])
        amount = np.hstack([self.amount, np.broadcast_to(amounts, (len(self.ids), len(ids)))])
        best = np.lexsort((who, far))[:, :self.k]
        self.far, self.who, self.amount = (np.take_along_axis(x, best, 1) for x in (far, who, amount))

    def reach(self) -> int:
        """How far the farthest of the neighbours still to beat is."""
        return int(self.far[:, -1].max())


def _leaves(rows: DataFrame, k: int, leaf_rows: int) -> DataFrame:
    """``rows``, sorted by group, present features and place on the curve, in leaves."""
    def scan(batches) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("leaf", pa.int64()), ("peer_group", pa.int64()), ("mask", pa.int32())]
                           + [(c, pa.list_(pa.int64())) for c in ("low", "high")] + [("reach", pa.int64())]
                           + [(c, pa.list_(pa.int64())) for c in ("ids", "points", "amounts")])

        def leaf(held):
            table = np.array(held, np.int64)
            ids, amounts, points, mask = table[:, 2], table[:, 3], table[:, 4:], int(table[0, 1])
            nearest = _Nearest(ids, k)
            nearest.meet(_distances(points, points, mask), ids, amounts)
            return (int(ids.min()), int(table[0, 0]), mask, points.min(0).tolist(), points.max(0).tolist(),
                    nearest.reach(), ids.tolist(), points.ravel().tolist(), amounts.tolist())

        def leaves():
            held = []
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if held and (row[:2] != held[0][:2] or len(held) == leaf_rows):
                        yield leaf(held)
                        held = []
                    held.append(row)
            if held:
                yield leaf(held)

        for found in leaves():
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(found, schema)], schema=schema)

    return rows.mapInArrow(scan, _LEAF)


def _gap(k: int) -> Column:
    """How far apart two leaves' boxes are in feature ``k``."""
    a_low, a_high, b_low, b_high = (F.col(c)[k] for c in ("a_low", "a_high", "low", "high"))
    return F.greatest(a_low - b_high, b_low - a_high, F.lit(0))


def _refined(wide: int, k: int):
    """Each leaf's rows come first, then the leaves to look into, the nearest first."""
    def scan(batches) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for k in range(batch.num_rows):
                    leaf, bound, mask = (batch.column(c)[k].as_py() for c in range(3))
                    yield leaf, bound, mask, *(batch.column(c)[k].values.to_numpy() for c in (3, 4, 5))

        for _, met in groupby(rows(), lambda r: r[0]):
            _, _, mask, ids, points, amounts = next(met)
            points, nearest = points.reshape(-1, wide), _Nearest(ids, k)
            nearest.meet(_distances(points, points, mask), ids, amounts)
            for _, bound, other, their_ids, theirs, paid in met:
                if bound <= nearest.reach():
                    nearest.meet(_distances(points, theirs.reshape(-1, wide), mask & other), their_ids, paid)
            known = nearest.far < FAR
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(known.sum(1)), pa.array(np.where(known, nearest.amount, 0).sum(1))],
                                             ["id", "peers", "peer_total"])
    return scan


def nearest_totals(rows: DataFrame, features: list[str], k: int = 10, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``id, peers, peer_total``: how many neighbours each row has among its k nearest
    in the same ``peer_group``, and the sum of their ``amount``.

    ``rows`` has the whole numbers ``id`` (unique), ``peer_group``, ``amount`` and up to four
    ``features``, which may be null.  A distance is the sum of squared differences in
    the features both rows have, over their number; ties go to the smaller ``id``, and
    rows that share no feature are no neighbours, nor is anyone of a null group.

    What is compared pair by pair are the leaves of one group, never its rows."""
    names = [f"f{k}" for k in range(len(features))]
    rows = stored(rows.select(*[F.col(c).cast("long").alias(c) for c in ("id", "peer_group", "amount")],
                              *[F.col(c).cast("long").alias(n) for c, n in zip(features, names)]), "peer_rows")
    edges = rows.agg(*[F.struct(F.min(n), F.max(n)).alias(n) for n in names]).first()
    spans = {n: tuple(v or 0 for v in edges[n]) for n in names}
    mask = reduce(Column.__add__, [F.when(F.col(n).isNotNull(), 1 << k).otherwise(0) for k, n in enumerate(names)])
    placed = (rows.withColumn("mask", mask).where("mask > 0 and peer_group is not null")
              .withColumn("place", _curve(names, spans)))
    order = ["peer_group", "mask", "place", "id"]
    sorted_rows = placed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "peer_group", "mask", "id", "amount", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    leaves = stored(_leaves(sorted_rows, k, leaf_rows), "peer_leaves")

    boxes = leaves.select("leaf", "peer_group", "mask", "low", "high")
    mine = leaves.select(*[F.col(c).alias(f"a_{c}") for c in ("leaf", "peer_group", "mask", "low", "high", "reach")])
    shared = F.col("a_mask").bitwiseAND(F.col("mask"))
    apart = reduce(Column.__add__, [F.when(shared.bitwiseAND(F.lit(1 << k)) > 0, _gap(k) * _gap(k)).otherwise(0)
                                    for k in range(len(names))])
    bound = apart * F.expr(f"{SCALE} div greatest(bit_count(a_mask & mask), 1)")
    visits = (mine.join(boxes, (F.col("a_peer_group") == F.col("peer_group")) & (F.col("a_leaf") != F.col("leaf"))
                        & (shared > 0) & (bound <= F.col("a_reach")))
              .select(F.col("a_leaf").alias("of"), bound.alias("bound"), "leaf"))
    load = ["mask", "ids", "points", "amounts"]
    todo = (leaves.select(F.col("leaf").alias("of"), F.lit(-1).cast("long").alias("bound"), *load)
            .union(visits.join(leaves.select("leaf", *load), "leaf").select("of", "bound", *load)))
    found = (todo.repartition("of").sortWithinPartitions("of", "bound")
             .mapInArrow(_refined(len(names), k), "id long, peers long, peer_total long"))
    return rows.select("id").join(found, "id", "left").select(
        "id", F.coalesce("peers", F.lit(0)).alias("peers"), F.when(F.col("peers") > 0, F.col("peer_total")).alias("peer_total"))
