"""Exact k-nearest-neighbour imputation on small integer features.

Each target column is imputed from the original values: donors are rows that
have the target, receivers rows that lack it.  The distance between a
receiver and a donor uses only the features both have: squared differences
summed and scaled by ``features / shared``; pairs sharing no feature are not
neighbours.  The k nearest donors are taken, ties broken by lower donor id
and then lower target value, and their target values averaged.  A receiver
with no neighbour gets the mean over all donors.

Comparing every receiver with every donor is quadratic, so the search runs on
a grid instead, with equi-joins only:

1. Against a receiver, a donor shares exactly the features both have (a
   subset ``sid``), and its distance depends only on its values on ``sid``.
   So donors are projected onto every subset of their present features and,
   per (donor feature mask, subset, projected values), only the k best by
   (id, target) are kept; no other can ever be chosen.
2. Receivers with identical features get identical answers, so they are
   reduced to distinct vectors and joined back at the end.
3. Features are cut into cells of width ``W``.  A donor projection is
   published under (its feature mask, subset, cells on the subset).  A
   receiver probes, for every subset of its present features, every donor
   mask that shares exactly that subset with it, and its own and the adjacent
   cells.  The equi-join on those keys yields exactly the pairs within ``W``
   on every shared feature, and no pair that shares a different subset.
4. A donor not found differs by more than ``W`` in some shared feature, so it
   is at least ``12/4 * (W + 1)^2`` away on the scaled distance used here.  A
   receiver whose k-th found neighbour is nearer than that is settled; the
   others go to the next round with a wider cell.  Once ``W`` covers the
   whole value range every donor is found and all receivers settle.

Distances are compared as exact integers (``12 / shared`` times the sum of
squares, the same order as the definition above).
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import checkpoint_dir


def _subsets(n: int) -> list[tuple[int, ...]]:
    return [s for r in range(1, n + 1) for s in combinations(range(n), r)]


def _mask(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b,
                  [F.when(c.isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)])


def _null_safe(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in zip(left, right)])


def _cell(c: Column, width: int) -> Column:
    return F.floor(c / F.lit(width)).cast("long")


def _has(sid: Column, j: int) -> Column:
    return sid.bitwiseAND(F.lit(1 << j)) > 0


def _sid_array(m: int) -> Column:
    return F.array(*[F.lit(sum(1 << j for j in s)) for s in _subsets(m)])


def _probes(active: DataFrame, m: int, width: int) -> DataFrame:
    """Keys a receiver looks up.  For each subset ``sid`` of its present
    features it can share exactly ``sid`` only with donors whose present
    features are ``sid`` plus any the receiver lacks; for each such donor
    mask it probes its own and the adjacent cells on ``sid``."""
    full = (1 << m) - 1
    p = active.withColumn("sid", F.explode(_sid_array(m))).where(
        F.col("sid").bitwiseAND(F.col("_mu")) == F.col("sid"))
    p = p.withColumn("_x", F.explode(F.array(*[F.lit(x) for x in range(full + 1)]))).where(
        F.col("_x").bitwiseAND(F.col("_mu")) == 0)
    p = p.withColumn("_mv", F.col("sid").bitwiseOR(F.col("_x")))
    for j in range(m):
        p = p.withColumn(f"_o{j}", F.explode(
            F.when(_has(F.col("sid"), j), F.array(F.lit(-1), F.lit(0), F.lit(1)))
            .otherwise(F.array(F.lit(0)))))
    return p.select(*[f"u{j}" for j in range(m)], "_mu", "_mv", "sid", *[
        F.when(_has(F.col("sid"), j), _cell(F.col(f"u{j}"), width) + F.col(f"_o{j}"))
        .otherwise(F.lit(0).cast("long")).alias(f"c{j}") for j in range(m)])


def _donor_projections(dv: DataFrame, m: int, k: int) -> DataFrame:
    """Donors projected onto every subset ``sid`` of their present features.

    Against a receiver sharing exactly ``sid`` the distance depends only on
    the projection, so per (donor mask, sid, projected values) only the k best
    donors by (id, target) can be chosen; the rest are dropped once, before
    any round."""
    p = dv.withColumn("sid", F.explode(_sid_array(m))).where(
        F.col("sid").bitwiseAND(F.col("_mv")) == F.col("sid"))
    p = p.select("_d_id", "_d_t", "_mv", "sid", *[
        F.when(_has(F.col("sid"), j), F.col(f"v{j}")).alias(f"w{j}") for j in range(m)])
    best = Window.partitionBy("_mv", "sid", *[f"w{j}" for j in range(m)]).orderBy("_d_id", "_d_t")
    return p.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k).drop("_r")


def _published(proj: DataFrame, m: int, width: int) -> DataFrame:
    """Keys a donor projection is found under: its cells on ``sid``."""
    return proj.select("_d_id", "_d_t", "_mv", "sid", *[f"w{j}" for j in range(m)], *[
        F.when(_has(F.col("sid"), j), _cell(F.col(f"w{j}"), width))
        .otherwise(F.lit(0).cast("long")).alias(f"c{j}") for j in range(m)])


def _widths(first: int, growth: int, span: int) -> list[int]:
    out, w = [], max(1, first)
    while w < span:
        out.append(w)
        w *= growth
    out.append(max(w, span, 1))
    return out


def neighbour_totals(rows: DataFrame, target: str, features: list[str], id_col: str,
                     k: int = 10, first_width: int = 2, growth: int = 4,
                     exact: bool = True) -> DataFrame:
    """Per receiver row (``target`` null): ``id_col``, the features, and
    ``nb_total`` / ``nb_n``: sum and count of the target over its k nearest
    donors, or over all donors when it has no neighbour.

    With ``exact=False`` a single grid round is run and a receiver keeps the
    neighbours found in its own and adjacent cells (an approximate search
    whose cost does not depend on how far the true neighbours are)."""
    checkpoint_dir(rows.sparkSession)
    others = [f for f in features if f != target]
    m = len(others)
    base = rows.select(id_col, *features)
    donors = base.where(F.col(target).isNotNull())
    receivers = base.where(F.col(target).isNull())

    best = Window.partitionBy(*others).orderBy(id_col, target)
    dv = (donors.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k)
          .select(F.col(id_col).alias("_d_id"), F.col(target).cast("long").alias("_d_t"),
                  *[F.col(f).cast("long").alias(f"v{j}") for j, f in enumerate(others)]))
    dv = dv.withColumn("_mv", _mask([F.col(f"v{j}") for j in range(m)]))
    rv = (receivers.select(*[F.col(f).cast("long").alias(f"u{j}") for j, f in enumerate(others)])
          .distinct())
    rv = rv.withColumn("_mu", _mask([F.col(f"u{j}") for j in range(m)]))
    ucols = [f"u{j}" for j in range(m)]

    spans = base.agg(*[(F.max(f) - F.min(f)).alias(f) for f in others]).first()
    span = int(max([s for s in spans if s is not None], default=0))
    widths = _widths(first_width, growth, span) if exact else [max(1, first_width)]

    proj = _donor_projections(dv, m, k).checkpoint()
    settled = []
    active = rv
    for i, width in enumerate(widths):
        complete = exact and width >= span
        probes = _probes(active, m, width)
        published = _published(proj, m, width)
        keys = ["_mv", "sid"] + [f"c{j}" for j in range(m)]
        pairs = probes.join(published, keys)
        sq = reduce(lambda a, b: a + b, [
            F.when(F.col("sid").bitwiseAND(F.lit(1 << j)) > 0,
                   (F.col(f"u{j}") - F.col(f"w{j}")) * (F.col(f"u{j}") - F.col(f"w{j}")))
            .otherwise(F.lit(0).cast("long")) for j in range(m)])
        dist = sq * (F.lit(12) / F.bit_count("sid")).cast("long")
        nearest = Window.partitionBy(*ucols).orderBy("_dist", "_d_id", "_d_t")
        top = (pairs.select(*ucols, dist.alias("_dist"), "_d_id", "_d_t")
               .withColumn("_r", F.row_number().over(nearest)).where(F.col("_r") <= k))
        stats = top.groupBy(*ucols).agg(F.count(F.lit(1)).alias("nb_n"),
                                        F.sum("_d_t").alias("nb_total"),
                                        F.max("_dist").alias("_kth"))
        stats = stats.withColumnsRenamed({c: f"_s{c}" for c in ucols})
        found = active.join(stats, _null_safe([F.col(c) for c in ucols],
                                              [F.col(f"_s{c}") for c in ucols]),
                            "left").select(*ucols, "nb_n", "nb_total", "_kth")
        bound = 3 * (width + 1) ** 2
        done = F.lit(True) if (complete or not exact or i == len(widths) - 1) else (
            F.coalesce(F.col("nb_n"), F.lit(0)) >= k) & (F.col("_kth") < F.lit(bound))
        found = found.withColumn("_done", done).checkpoint()
        settled.append(found.where("_done").select(*ucols, "nb_n", "nb_total"))
        active = found.where(~F.col("_done")).select(*ucols).withColumn(
            "_mu", _mask([F.col(c) for c in ucols]))
        if i < len(widths) - 1 and active.isEmpty():
            break

    answers = reduce(DataFrame.unionByName, settled)
    all_total = donors.select(F.sum(F.col(target).cast("long"))).scalar()
    all_n = donors.select(F.count(target)).scalar()
    rec = receivers.select(id_col, *features, *[F.col(f).cast("long").alias(f"_k{j}")
                                                for j, f in enumerate(others)])
    joined = rec.join(answers, _null_safe([F.col(f"_k{j}") for j in range(m)],
                                          [F.col(c) for c in ucols]), "left")
    has_nb = F.coalesce(F.col("nb_n"), F.lit(0)) > 0
    return joined.select(
        id_col, *features,
        F.when(has_nb, F.col("nb_total")).otherwise(all_total).alias("nb_total"),
        F.when(has_nb, F.col("nb_n")).otherwise(all_n).alias("nb_n"))
