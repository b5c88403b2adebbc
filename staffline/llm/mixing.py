"""Mixing sources to target weights, in blocks of equal words.

The mix is dealt out in blocks.  First the sources get whole numbers of blocks
by highest quotients (Sainte-Lague: a source with ``k`` blocks bids its target
over ``2k + 1``), then each source's blocks go to its shards in the same way.
Within a shard documents stand in a seeded order, and its quota says how often
each block of that line is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.tables import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"
#: No document or source is taken more often than this.
MAX_REPEATS = 3
#: A source is cut into shards of about so many documents, which are ordered together.
SHARD_ROWS = 50_000
#: A corpus is dealt in so many blocks at least, and in so many a shard.
BLOCKS, SHARD_BLOCKS = 1 << 16, 1 << 10


def capped_targets(sources: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source, weight, source_size``) with a ``target``: all words
    shared by weight, none above ``repeats`` times its source's size, and what
    that leaves over shared by weight among the others.

    In order of size per weight, sources reach their limit one after the other;
    the first that doesn't sets the words per weight for all that follow.  One
    task orders the sources, a row each."""
    cap, weight = F.col("source_size") * repeats, F.col("weight")
    order = Window.orderBy(F.col("source_size") / weight, F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    level = left / F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    free = sources.withColumn("level", F.when(level * weight < cap, level))
    shared = F.first("level", ignorenulls=True).over(everything) * weight
    return free.withColumn("target", F.least(cap.cast("double"), shared)).drop("level")


def apportion(claims: DataFrame, group: list[str], key: list[str], claim: str, seats: str, quota: str) -> DataFrame:
    """``claims`` with the ``quota`` of its ``seats`` that each row gets in its
    ``group`` by highest quotients; ties go to the smaller ``key``.

    Rounding shares up and down bounds every quota from both sides, so only the
    few seats between are ranked, some four a row however many seats there are."""
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(claim), F.sum(claim).over(whole)), F.lit(0.0))
    spread = F.count(F.lit(1)).over(whole) / 2
    bounded = (claims.withColumn("_low", F.greatest(F.floor(share * (F.col(seats) - spread) - 0.5), F.lit(0)))
               .withColumn("_high", F.floor(share * (F.col(seats) + spread) + 1.5))
               .withColumn("_open", F.col(seats) - F.sum("_low").over(whole)))
    order = whole.orderBy(F.desc(F.col(claim) / (2 * F.col("_seat") - 1)), *key, "_seat")
    ranked = (bounded.withColumn("_seat", F.explode(F.expr("sequence(_low + 1, _high + 1)")))
              .withColumn("_won", (F.row_number().over(order) <= F.col("_open")).cast("long")))
    return (ranked.groupBy(*claims.columns, "_low").agg(F.sum("_won").alias("_won"))
            .withColumn(quota, F.col("_low") + F.col("_won")).drop("_low", "_won"))


def _spans(repeats: int) -> Column:
    """The parts of a document at words ``start`` to ``start + size`` of its shard's
    line, one for each block it reaches into, with the times each is taken.

    Of ``blocks``, a quota takes all equally often and the rest once more, evenly
    spaced from a seeded place on."""
    first, last = "((start + 1) * blocks - 1) div words", "((start + size) * blocks - 1) div words"
    more = "((b + 1) * (quota % blocks) + turn) div blocks - (b * (quota % blocks) + turn) div blocks"
    return F.expr(f"""
        filter(transform(if(size > 0, sequence({first}, {last}), array()), b -> named_struct(
            'start', greatest(b * words div blocks - start, 0L),
            'stop', least((b + 1) * words div blocks - start, size),
            'times', least(quota div blocks + {more}, {repeats}L))), s -> s.times > 0)""")


def mix_sources(docs: DataFrame, weights: DataFrame, repeats: int = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """Which words of each document a mix takes that has as many words as ``docs``
    and shares them among sources by weight.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words and is read several
    times, so it should be a stored table; ``weights`` has a positive ``weight``
    for each ``source``.  Null is a source like any other; one without a weight
    is left out.  Returns ``doc_id, source, size, source_size, target, spans``;
    ``spans`` holds word ranges (``start, stop``) and how many ``times`` each is
    taken, at most ``repeats``.  Documents without words have none; repeated
    rows are documents of their own.  The same input and ``seed`` give the same mix.

    A source misses its target by at most some blocks, each a 65,536th of the
    corpus, or less if it is large."""
    docs = docs.select("doc_id", "source", "size")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    named = weights.select(F.col("source").alias("weighted"), "weight")
    sources = (capped_targets(sizes.join(named, F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted"), repeats)
               .withColumn("shards", F.ceil(F.col("rows") / SHARD_ROWS)))
    whole = Window.partitionBy()
    blocks = F.greatest(F.lit(BLOCKS), F.sum("shards").over(whole) * SHARD_BLOCKS)
    total = F.sum("source_size").over(whole)
    sources = (sources.withColumn("block", F.greatest(F.expr("1L"), F.floor(total / blocks)))
               .withColumn("seats", F.round(total / F.col("block")).cast("long")))
    quotas = stored(apportion(sources, [], ["source"], "target", "seats", "source_quota")
                    .withColumnRenamed("source", "dealt"), "source_quotas")

    dealt = (docs.join(quotas, F.col("source").eqNullSafe(F.col("dealt")))
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.col("shards"))))
    cells = dealt.groupBy("dealt", "shard", "block", "source_quota").agg(F.sum("size").alias("words"))
    cells = (apportion(cells, ["dealt"], ["shard"], "words", "source_quota", "quota")
             .select(F.col("dealt").alias("of"), F.col("shard").alias("part"), "words", "quota",
                     F.greatest(F.expr("1L"), F.round(F.col("words") / F.col("block")).cast("long")).alias("blocks"))
             .withColumn("turn", F.pmod(F.xxhash64("of", "part", F.lit(seed)), F.col("blocks"))))
    line = (Window.partitionBy("dealt", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, -1))
    placed = dealt.withColumn("start", F.coalesce(F.sum("size").over(line), F.lit(0)))
    return (placed.join(cells, F.col("dealt").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
            .select("doc_id", "source", "size", "source_size", "target", _spans(repeats).alias("spans")))


def mixing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed with their sources weighing 1, 2, 3, 1, 2, 3... in order of name.

    Returns ``doc_id, size, source_size, target, taken``; a null text has no
    words and a null source comes last."""
    docs = stored(read_corpus(spark, base_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "document_sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)
    taken = F.expr("aggregate(spans, 0L, (n, s) -> n + (s.stop - s.start) * s.times)")
    return mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
