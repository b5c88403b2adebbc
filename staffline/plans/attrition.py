"""How likely employees are to leave, learned from the others.

Every employee is scored by a model that never saw them: staff are dealt into
folds by number, and each fold is scored by a logistic regression fitted to the
rest.  Status and exit dates serve as the answer to learn, never as a feature,
and so does nothing that they shape, such as how many records someone has.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staffline.functions.employees import GENDER_CODES, MARITAL_CODES, birth_year, encode, reconcile_exit, year_joined
from staffline.plans.attendance import attendance_figures
from staffline.plans.payroll import salary_figures
from staffline.session import stored
from staffline.sources.tables import Tables

FOLDS = 5
#: Ridge penalty; it keeps risks near the overall share where little can be learned.
PENALTY = 0.05
#: Risks stay this far from 0 and 1.
MARGIN = 1e-6
FEATURES = ["male", "married", "joined", "joined_squared", "born", "post_size", "hours", "late", "early", "pay"]


def left_company(employees: DataFrame) -> DataFrame:
    """Per employee whether they left: no record is active once exits are reconciled."""
    active = F.coalesce(F.col("status") == "Active", F.lit(False))
    return reconcile_exit(employees).groupBy("employee_no").agg((~F.bool_or(active)).alias("left_company"))


def attrition_features(employees: DataFrame, attendance: DataFrame, salary: DataFrame) -> DataFrame:
    """Per employee what is known of them apart from their exit, null where unknown.

    Records of one employee that disagree count with their smallest value;
    ``post_size`` is how many people share their designation."""
    joined = year_joined(F.col("date_joined"))
    people = employees.groupBy("employee_no").agg(
        F.min(encode(F.col("gender"), GENDER_CODES)).alias("male"),
        F.min(encode(F.col("marital_status"), MARITAL_CODES)).alias("married"),
        F.min(joined).alias("joined"), F.min(birth_year(F.col("year_of_birth"))).alias("born"),
        F.min("designation_id").alias("designation_id"))
    posts = people.groupBy("designation_id").agg(F.log(F.count(F.lit(1))).alias("post_size"))
    worked = attendance_figures(attendance).select(
        "employee_no", F.col("average_work_time").alias("hours"), F.col("average_late_hours").alias("late"),
        F.col("average_leave_early_hours").alias("early"))
    paid = salary_figures(salary).select("employee_no", F.log(F.greatest(F.col("average_salary"), F.lit(1))).alias("pay"))
    return (people.join(posts, "designation_id", "left").join(worked, "employee_no", "left").join(paid, "employee_no", "left")
            .withColumn("joined_squared", (F.col("joined") - 2010) * (F.col("joined") - 2010))
            .select("employee_no", *[F.col(c).cast("double").alias(c) for c in FEATURES]))


def _standardised(rows: list[Row], column: str) -> Column | None:
    """``column`` around its mean in the folds summed up in ``rows``, in standard
    deviations and 0 where missing; None if it tells nothing there."""
    n, total, squares = (sum(r[f"{part}_{column}"] or 0 for r in rows) for part in ("n", "sum", "squares"))
    spread = math.sqrt(max(0.0, squares / n - (total / n) ** 2)) if n else 0.0
    return F.coalesce((F.col(column) - total / n) / spread, F.lit(0.0)) if spread > 1e-9 else None


def out_of_fold_risk(rows: DataFrame, folds: int = FOLDS, penalty: float = PENALTY) -> DataFrame:
    """``rows`` (``employee_no, left_company`` and FEATURES) with each one's ``risk``
    to leave, between 0 and 1, from a model of the other folds.

    If all of the others left, or none, the risk is their share, drawn in a
    little; so it is where no feature differs among them."""
    known = {f"{c}_known": F.col(c).isNotNull().cast("double") for c in FEATURES}
    dealt = stored(rows.withColumns(known).withColumns({
        "fold": F.pmod(F.xxhash64("employee_no"), F.lit(folds)), "label": F.col("left_company").cast("double")}),
        "attrition_features")
    columns = [*FEATURES, *known]
    sums = [a for c in columns for a in (F.count(c).alias(f"n_{c}"), F.sum(c).alias(f"sum_{c}"),
                                         F.sum(F.col(c) * F.col(c)).alias(f"squares_{c}"))]
    per_fold = dealt.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("left"), *sums)
    folded = per_fold.agg(F.collect_list(F.struct(*per_fold.columns))).first()[0]  # an entry per fold
    scored = [dealt.limit(0).withColumn("risk", F.lit(0.0))]
    for fold in folded:
        others = [r for r in folded if r is not fold]
        n, left = sum(r["n"] for r in others), sum(r["left"] for r in others)
        features = [x for x in (_standardised(others, c) for c in columns) if x is not None]
        held_out = dealt.where(F.col("fold") == fold["fold"])
        if not features or not 0 < left < n:
            scored.append(held_out.withColumn("risk", F.lit((left + 0.5) / (n + 1))))
            continue
        vector = array_to_vector(F.array(*features)).alias("features")
        model = (LogisticRegression(regParam=penalty, standardization=False, maxIter=20)
                 .fit(dealt.where(F.col("fold") != fold["fold"]).select("label", vector)))
        risk = vector_to_array("probability")[1]
        scored.append(model.transform(held_out.select("*", vector)).select(
            *dealt.columns, F.least(F.greatest(risk, F.lit(MARGIN)), F.lit(1 - MARGIN)).alias("risk")))
    return reduce(DataFrame.union, scored).select("employee_no", "left_company", "risk")


def attrition_risk(employees: DataFrame, attendance: DataFrame, salary: DataFrame) -> DataFrame:
    """Per employee: whether they left, and the risk of it as judged from the others."""
    return out_of_fold_risk(left_company(employees).join(
        attrition_features(employees, attendance, salary), "employee_no"))


def attrition_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return attrition_risk(t.employees, t.attendance, t.salary)
