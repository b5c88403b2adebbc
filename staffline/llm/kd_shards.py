"""Sharding by a k-d tree over document metadata, with near-equal bytes.

Starting from one cell with all rows, each cell is cut at the weighted median
of its widest dimension until the leaves have the target size.  Medians come
from distributed histograms that are refined until the cut is exact; only one
row per cell reaches the driver.  A lookup by any of the dimensions then opens
few shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.tables import read_corpus, stored

BITS = 12                 # a histogram has at most 2**BITS buckets per cell
BLOCK_ROWS = 50_000       # rows numbered together
TIE_TOLERANCE = 0.002     # how far, in target sizes, a cut may move to keep equal rows together


def _cells(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table with one row per tree cell, at most as many as there are shards."""
    columns = [c.split() for c in schema.split(", ")]
    values = F.array(*[F.struct(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(row, columns)])
                       for row in rows])
    return F.broadcast(spark.range(1).select(F.inline(values)))


def _cuts(points: DataFrame, value: str, wanted: dict[int, tuple[float, int, int]]) -> dict[int, tuple[int, int, int]]:
    """For each cell the first ``value`` at which the running weight reaches the
    wanted one: ``(value, weight below it, weight at it)``.

    ``wanted`` holds per cell the weight to reach and the lowest and highest
    value.  Each pass narrows every cell's range to one histogram bucket."""
    spark = points.sparkSession
    state = {c: [low, max(0, (high - low).bit_length() - BITS), target, 0]
             for c, (target, low, high) in wanted.items()}
    found: dict[int, tuple[int, int, int]] = {}
    while state:
        cells = _cells(spark, [(c, low, min(low + (1 << (shift + BITS)), 1 << 63) - 1, shift, float(target - below))
                               for c, (low, shift, target, below) in state.items()],
                       "cell int, low long, high long, shift int, rest double")
        bucket = F.expr(f"shiftright({value} - low, shift)")
        sums = (points.join(cells, "cell").where(F.col(value).between(F.col("low"), F.col("high")))
                .groupBy("cell", "rest", bucket.alias("bucket")).agg(F.sum("weight").alias("weight")))
        order = Window.partitionBy("cell").orderBy("bucket")
        first = (sums.withColumn("sum", F.sum("weight").over(order)).where("sum >= rest")
                 .groupBy("cell").agg(F.min(F.struct("bucket", "sum", "weight")).alias("hit")).select("cell", "hit.*"))
        for cell, at, total, weight in first.collect():  # one row per cell
            low, shift, target, below = state[cell]
            low, below = low + (at << shift), below + total - weight
            if shift:
                state[cell] = [low, max(0, shift - BITS), target, below]
            else:
                found[cell] = (low, below, weight)
                del state[cell]
    return found


def shards_for(total_bytes: int, target_bytes: float) -> int:
    """How many leaves keep each at or below ``target_bytes``, but for single rows."""
    return max(1, math.ceil(total_bytes / target_bytes - 1e-6))


def kd_tree_shards(points: DataFrame, dimensions: list[str], target_bytes: float) -> DataFrame:
    """``points`` with a ``shard``, numbered from 0: cells are cut until each
    weighs ``target_bytes`` or, as all shards weigh the same, a little less.

    ``points`` has the long columns ``id`` (never null), ``weight`` (positive)
    and ``dimensions`` (never null); it is read several times, so it should be
    a stored table.  Shards differ by a few rows' weight.  Rows that are equal in the cut
    dimension stay together unless that would unbalance the shards; then they
    are divided by ``id``, and rows equal in that too stay together.  An empty
    table gives an empty result."""
    spark = points.sparkSession
    cells = points.select("*", F.lit(0).alias("cell"))
    spread: list[int] | None = None
    total = points.agg(F.sum("weight")).first()[0] or 0
    shards = shards_for(total, target_bytes)
    open_cells = {0: shards}  # how many leaves each cell still has to give
    while any(n > 1 for n in open_cells.values()):
        sums = [F.sum("weight").alias("weight"), F.min("id").alias("id_low"), F.max("id").alias("id_high")]
        for k, d in enumerate(dimensions):
            sums += [F.min(d).alias(f"low{k}"), F.max(d).alias(f"high{k}")]
        stats = {r["cell"]: r for r in cells.groupBy("cell").agg(*sums).collect()}  # one row per cell
        if spread is None:
            spread = [max(1, stats[0][f"high{k}"] - stats[0][f"low{k}"]) for k in range(len(dimensions))]
        axis, wanted, split = {}, {}, {}
        for cell, r in stats.items():
            if open_cells[cell] > 1:
                k = max(range(len(dimensions)), key=lambda k: (r[f"high{k}"] - r[f"low{k}"]) / spread[k])
                axis[cell] = k
                target = r["weight"] * (open_cells[cell] // 2) / open_cells[cell]
                wanted[cell] = (target, r[f"low{k}"], r[f"high{k}"])
        along = cells.join(_cells(spark, list(axis.items()), "cell int, axis int"), "cell").withColumn(
            "value", F.element_at(F.array(*dimensions), F.col("axis") + 1))
        slack = TIE_TOLERANCE * total / shards
        ties = {}
        for cell, (value, below, at) in _cuts(along, "value", wanted).items():
            target = wanted[cell][0]
            if below + at - target <= slack:
                split[cell] = (value, 1, 0)                      # equal rows all go left
            elif target - below <= slack:
                split[cell] = (value, 0, 0)                      # equal rows all go right
            else:
                split[cell] = (value, 2, 0)
                ties[cell] = (target - below, stats[cell]["id_low"], stats[cell]["id_high"])
        if ties:
            tied = along.join(_cells(spark, [(c, split[c][0]) for c in ties], "cell int, cut long"), "cell")
            for cell, (value, below, at) in _cuts(tied.where("value = cut"), "id", ties).items():
                nearer = below + at - ties[cell][0] <= ties[cell][0] - below  # does the last row go left?
                split[cell] = (split[cell][0], 2, value if nearer else value - 1)
        rows = [(c, axis[c], cut, mode, tie) for c, (cut, mode, tie) in split.items()]
        known = _cells(spark, rows, "cell int, axis int, cut long, mode int, tie long")
        value = F.element_at(F.array(*dimensions), F.col("axis") + 1)
        left = ((value < F.col("cut")) | ((value == F.col("cut")) & (
            (F.col("mode") == 1) | ((F.col("mode") == 2) & (F.col("id") <= F.col("tie"))))))
        cells = (cells.join(known, "cell", "left")
                 .withColumn("cell", F.when(F.col("axis").isNull(), F.col("cell") * 2)
                             .otherwise(F.col("cell") * 2 + F.when(left, 0).otherwise(1)))
                 .drop("axis", "cut", "mode", "tie"))
        open_cells = {2 * c + side: n for c, m in open_cells.items()
                      for side, n in (((0, m // 2), (1, m - m // 2)) if m > 1 else ((0, m),))}
    leaves = {c: k for k, c in enumerate(sorted(open_cells))}
    names = _cells(spark, list(leaves.items()), "cell int, shard int")
    return cells.join(names, "cell").drop("cell")


def with_slots(rows: DataFrame, group: str, id_col: str) -> DataFrame:
    """``rows`` numbered from 0 without gaps in each ``group``, as ``slot``.

    Rows are numbered in blocks of about BLOCK_ROWS and each block starts where
    the one before it ends, so no task sorts a whole group.  ``rows`` should be
    a stored table."""
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(group, "block").agg(F.count("*").alias("size"))
    before = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select(group, "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    inside = F.row_number().over(Window.partitionBy(group, "block").orderBy(id_col))
    return (dealt.withColumn("inside", inside).join(base, [group, "block"])
            .withColumn("slot", F.col("base") + F.col("inside") - 1).drop("block", "inside", "base"))


def sharding_job(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """All documents in ``shards`` shards of near-equal bytes, cut by text size and
    text checksum, so a lookup by either opens few shards and copies of a text
    share one.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; a null
    text has no bytes and the checksum of an empty one."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    points = stored(read_corpus(spark, base_dir, "documents").select(
        F.coalesce(F.col("doc_id"), F.lit(-1)).cast("long").alias("id"), F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("weight"), F.crc32(text).alias("text_crc32")), "shard_points")
    target = (points.agg(F.sum("weight")).first()[0] or shards) / shards
    placed = stored(kd_tree_shards(points, ["weight", "text_crc32"], target), "shards")
    return with_slots(placed, "shard", "id").select(
        "doc_id", F.col("weight").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
