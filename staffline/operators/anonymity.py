"""Groups of similar people, each large enough that no one in it stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import stored


def similar_groups(cells: DataFrame, traits: list[str], least: int) -> DataFrame:
    """``cells`` with the ``group`` each belongs to, a text.

    ``cells`` has a row per combination of the whole-number ``traits`` (never
    null) with its count of ``people``.  Starting from all people, a group is cut
    in two at a value of one trait, as evenly as it can be, until every cut would
    leave fewer than ``least`` on a side.  So the groups' ranges never overlap,
    and only if there are fewer than ``least`` people is a group smaller.  All
    groups are cut in the same pass; passes grow with the logarithm of the cells."""
    values = [F.col(t).cast("long") for t in traits]
    listed = F.inline(F.array(*[F.struct(F.lit(k).alias("trait"), v.alias("value")) for k, v in enumerate(values, 1)]))
    whole = Window.partitionBy("group", "trait")
    smaller = F.least("low", "high")
    state = stored(cells.select("*", F.lit("").alias("group"), F.lit(True).alias("open")), "similar_groups")
    while not state.where("open").isEmpty():
        cuts = (state.where("open").select("group", "people", listed)
                .groupBy("group", "trait", "value").agg(F.sum("people").alias("people"))
                .withColumn("low", F.sum("people").over(whole.orderBy("value")))
                .withColumn("high", F.sum("people").over(whole) - F.col("low")).where(smaller >= least)
                .groupBy("group").agg(F.max_by(F.struct("trait", "value"), F.struct(smaller, "trait", "value")).alias("cut")))
        side = F.when(F.element_at(F.array(*values), F.col("cut.trait")) <= F.col("cut.value"), "0").otherwise("1")
        found = F.col("cut").isNotNull()
        state = stored(state.join(cuts, "group", "left").select(
            *cells.columns, F.when(found, F.concat("group", side)).otherwise(F.col("group")).alias("group"),
            found.alias("open")), "similar_groups")
    return state.drop("open")
