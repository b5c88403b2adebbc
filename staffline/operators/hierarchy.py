"""Reporting lines and other tables in which every row points to at most one other.

Following such links level by level takes as many rounds as the longest chain
has levels.  Here the links double instead: once every row knows the row 2^k
steps ahead, one join tells it the row 2^(k+1) steps ahead, so a chain of
10,000 levels takes 14 rounds.  Each round's state is written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import stored


def follow_links(links: DataFrame) -> DataFrame:
    """Where the links from each ``node`` lead: ``node, last, steps, low, endless``.

    ``links`` has ``node`` (unique, not null) and ``next``; a chain ends at a node
    without ``next`` or at one that is no ``node``.  ``last`` is that end and
    ``steps`` how far it is.  Chains that run into a loop are ``endless``: they went
    far enough for ``last`` to lie on the loop and, seen from a node on the loop, for
    ``low`` to be its smallest node."""
    nxt = F.col("next")
    to = F.coalesce(nxt, F.col("node"))
    state = stored(links.select("node", to.alias("last"), nxt.isNotNull().cast("long").alias("steps"),
                                to.alias("low"), nxt.isNotNull().alias("endless")), "walks")
    distance, before = 1, None
    while open_walks := state.where("endless").count():
        # A walk that ends passes nodes at every distance from its end, so if no
        # walk ended in a round, none will.  The open ones then stay among themselves.
        if open_walks == before and distance >= open_walks:
            break
        before, distance = open_walks, distance * 2
        ahead = state.select(*[F.col(c).alias(f"_{c}") for c in state.columns])
        on = F.coalesce("_steps", F.lit(0)) > 0
        moved = state.where("endless").join(ahead, F.col("last") == F.col("_node"), "left").select(
            "node", F.when(on, F.col("_last")).otherwise(F.col("last")).alias("last"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.least("low", "_low").alias("low"),
            F.coalesce(on & F.col("_endless"), F.lit(False)).alias("endless"))
        state = stored(state.where("not endless").union(moved), "walks")
    return state


def loop_members(walks: DataFrame) -> DataFrame:
    """``node, loop`` for every node on a loop, named after its smallest node;
    ``walks`` is what ``follow_links`` returns."""
    endless = walks.where("endless")
    return (endless.join(endless.select(F.col("last").alias("node")).distinct(), "node", "left_semi")
            .select("node", F.col("low").alias("loop")))


def totals_below(links: DataFrame, totals: list[str]) -> DataFrame:
    """``node`` and its ``totals`` added up over itself and all nodes whose links lead to it.

    ``links`` has ``node``, ``next`` (null or another ``node``, no loops) and the
    number columns ``totals``.  After each round a node has the sums of all nodes
    less than twice as many steps below it; only sums move, never pairs of nodes."""
    state = stored(links.select("node", "next", *totals), "totals")
    while not state.where("next is not null").isEmpty():
        gained = (state.where("next is not null").groupBy(F.col("next").alias("_to"))
                  .agg(*[F.sum(c).alias(f"_{c}") for c in totals]))
        ahead = state.select(F.col("node").alias("_at"), F.col("next").alias("_next"))
        state = stored(state.join(gained, F.col("node") == F.col("_to"), "left")
                       .join(ahead, F.col("next") == F.col("_at"), "left")
                       .select("node", F.col("_next").alias("next"),
                               *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in totals]), "totals")
    return state.drop("next")


def manager_links(employees: DataFrame) -> DataFrame:
    """One row per employee number: its manager, the smallest non-null
    first-line manager among its rows (null if none)."""
    return employees.groupBy("employee_no").agg(F.min("reporting_emp_1").alias("manager"))


def reporting_chains(employees: DataFrame) -> DataFrame:
    """Per distinct employee: ``depth`` (managers above), ``top_manager`` (the
    last one reached) and ``in_cycle`` (the walk met a number it had visited).

    A walk stops before a number it has already visited, and after a number
    that has no staff-master row or no manager."""
    links = manager_links(employees).select(F.col("employee_no").alias("node"), F.col("manager").alias("next"))
    walks = follow_links(links)
    ended = walks.where("not endless").select(
        F.col("node").alias("employee_no"), F.col("steps").cast("int").alias("depth"),
        F.when(F.col("steps") > 0, F.col("last")).alias("top_manager"), F.lit(False).alias("in_cycle"))
    if walks.where("endless").isEmpty():
        return ended

    # A walk into a loop goes once around it and stops before the node it entered at.
    loops = loop_members(walks)
    around = (links.join(loops, "node").withColumn("length", F.count(F.lit(1)).over(Window.partitionBy("loop")))
              .select(F.col("next").alias("last"), F.col("node").alias("stop"), "length"))
    to_loop = (links.join(walks.where("endless"), "node", "left_semi").join(loops, "node", "left")
               .select("node", F.when(F.col("loop").isNull(), F.col("next")).alias("next")))
    depth = F.col("steps") + F.col("length") - 1
    return ended.union(follow_links(to_loop).join(around, "last").select(
        F.col("node").alias("employee_no"), depth.cast("int").alias("depth"),
        F.when(depth > 0, F.col("stop")).alias("top_manager"), F.lit(True).alias("in_cycle")))


def people_below(employees: DataFrame, pay: DataFrame) -> DataFrame:
    """Per manager with anyone below at any level: ``manager_no``, ``all_reports``
    and ``pay_total``, the sum of their ``average_salary`` in ``pay`` (null if none has one).

    Everyone on a reporting loop is below everyone else on it, so each loop counts
    as one unit whose members subtract only themselves."""
    managers = manager_links(employees)
    staff = (managers.join(pay.select("employee_no", "average_salary"), "employee_no", "left")
             .select(F.col("employee_no").alias("node"), F.col("manager").alias("next"), F.lit(1).cast("long").alias("people"),
                     F.coalesce(F.col("average_salary"), F.lit(0)).cast("long").alias("pay"),
                     F.col("average_salary").isNotNull().cast("long").alias("paid")))
    outside = (managers.select(F.col("manager").alias("node")).where("node is not null").distinct()
               .join(managers.select(F.col("employee_no").alias("node")), "node", "left_anti"))
    nodes = stored(staff.unionByName(outside, allowMissingColumns=True).na.fill(0, ["people", "pay", "paid"]), "managers")
    loops = stored(loop_members(follow_links(nodes.select("node", "next"))), "reporting_loops")

    sums = ["people", "pay", "paid"]
    units = nodes.join(loops, "node", "left").withColumn("unit", F.coalesce("loop", "node"))
    target = loops.select(F.col("node").alias("next"), F.col("loop").alias("next_loop"))
    upward = F.when(F.col("loop").isNull(), F.coalesce("next_loop", "next"))
    merged = (units.join(target, "next", "left").groupBy(F.col("unit").alias("node"))
              .agg(F.max(upward).alias("next"), *[F.sum(c).alias(c) for c in sums]))
    below = totals_below(merged, sums).select(F.col("node").alias("unit"), *[F.col(c).alias(f"all_{c}") for c in sums])
    others = {c: F.col(f"all_{c}") - F.col(c) for c in sums}
    return (units.join(below, "unit").where(others["people"] > 0).select(
        F.col("node").alias("manager_no"), others["people"].alias("all_reports"),
        F.when(others["paid"] > 0, others["pay"]).alias("pay_total")))


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node in ``links`` (``a``, ``b``): all that links join,
    directly or through others, named after the smallest.

    Each round every group is drawn to the smallest group it is linked with, and
    only links between different groups stay; nulls link nothing."""
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    groups = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                    .withColumn("group", F.col("node")), "groups")
    while not links.isEmpty():
        drawn = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next"))
                 .groupBy("node").agg(F.min("next").alias("next")))
        to = follow_links(drawn).select(F.col("node").alias("_from"), F.col("last").alias("_to"))

        def renamed(df: DataFrame, column: str) -> DataFrame:
            return (df.join(to, F.col(column) == F.col("_from"), "left")
                    .withColumn(column, F.coalesce("_to", column)).drop("_from", "_to"))

        groups = stored(renamed(groups, "group"), "groups")
        links = stored(renamed(renamed(links, "a"), "b").where("a <> b").distinct(), "links")
    return groups
