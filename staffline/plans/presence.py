"""Hours truly present by the clock: stays from clock-in to clock-out, shared out
among the days they touch, with time in overlapping records counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.parsing import clock_seconds, parse_iso_date
from staffline.operators.keys import keep_known_employees
from staffline.operators.spread import spread
from staffline.plans import sql_helpers as q
from staffline.sources.tables import Tables

DAY = 86_400


def daily_stays(attendance: DataFrame) -> DataFrame:
    """``employee_no, id, day, start, stop``: each record's stay in seconds of the
    days it touches, two at most.

    Records without a readable clock-in and clock-out, of no time at all or of
    more than 24 hours are left out."""
    day, start = parse_iso_date(F.col("date")), clock_seconds(F.col("in_time"))
    stop = clock_seconds(F.col("out_time")) + F.date_diff(parse_iso_date(F.col("out_date")), day) * DAY
    both = F.array(F.struct(F.col("day"), "start", F.least("stop", F.lit(DAY)).alias("stop")),
                   F.struct(F.date_add("day", 1).alias("day"), F.lit(0).alias("start"), (F.col("stop") - DAY).alias("stop")))
    # The times are read once: Spark doesn't repeat a generator's input in what follows.
    read = F.inline(F.array(F.struct(day.alias("day"), start.alias("start"), stop.alias("stop"))))
    return (attendance.select("employee_no", "id", read)
            .select("employee_no", "id", F.inline(F.when(F.col("stop") - F.col("start") <= DAY, both)))
            .where("start < stop"))


def presence_hours(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee and day: ``present_hours`` within at least one stay and
    ``clocked_hours``, all stays added up; they differ where time is claimed twice.

    Each day's stays are taken by start, and one adds what it reaches beyond all
    before it.  Copies of a record follow each other there and count once.  A
    task sorts one employee's day, so a badge that many share is spread by day."""
    order = Window.partitionBy("employee_no", "day").orderBy("start", "stop", "id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    new = ~F.col("id").eqNullSafe(F.lag("id").over(order)) | F.col("id").isNull()
    reached = F.greatest(F.col("start"), F.coalesce(F.max("stop").over(before), F.lit(0)))
    stays = spread(daily_stays(attendance), attendance.count(), "employee_no", "day")
    marked = stays.select("employee_no", "day", F.when(new, F.col("stop") - F.col("start")).alias("clocked"),
                          F.greatest(F.col("stop") - reached, F.lit(0)).alias("present"))
    hours = marked.groupBy("employee_no", "day").agg((F.sum("present") / 3600).alias("present_hours"),
                                                     (F.sum("clocked") / 3600).alias("clocked_hours"))
    return keep_known_employees(hours, employees)


def presence_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return presence_hours(t.attendance, t.employees)


_STAY = (f"epoch({q.iso_date_sql('date')}) + {q.clock_sql('in_time')} AS a, "
         f"epoch({q.iso_date_sql('out_date')}) + {q.clock_sql('out_time')} AS b")
PRESENCE_HOURS_SQL = f"""
WITH s AS (SELECT employee_no, id, a, b FROM (SELECT DISTINCT employee_no, id, {_STAY} FROM attendance
           WHERE employee_no IN (SELECT employee_no FROM employees)) WHERE b > a AND b - a <= 86400),
d AS (SELECT employee_no, id, floor(a / 86400) * 86400 AS d, a, least(b, floor(a / 86400) * 86400 + 86400) AS b FROM s
      UNION ALL SELECT employee_no, id, floor(a / 86400) * 86400 + 86400, floor(a / 86400) * 86400 + 86400, b FROM s
      WHERE b > floor(a / 86400) * 86400 + 86400),
-- Time is present between two neighbouring clock times if some stay covers both.
t AS (SELECT employee_no, d, a AS p FROM d UNION SELECT employee_no, d, b FROM d),
n AS (SELECT *, lead(p) OVER (PARTITION BY employee_no, d ORDER BY p) AS nxt FROM t),
p AS (SELECT employee_no, d, sum(nxt - p) AS present FROM n WHERE EXISTS (
        SELECT 1 FROM d WHERE d.employee_no = n.employee_no AND d.d = n.d AND d.a <= n.p AND d.b >= n.nxt) GROUP BY employee_no, d)
SELECT employee_no, CAST(make_timestamp(CAST(d * 1000000 AS BIGINT)) AS DATE) AS day,
       any_value(present) / 3600 AS present_hours, sum(b - a) / 3600 AS clocked_hours
FROM d JOIN p USING (employee_no, d) GROUP BY employee_no, d
"""
