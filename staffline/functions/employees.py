"""Staff-master rules: titles, status and exit dates, imputation features.

All comparisons are exact: ``'male'``, ``'Female '`` and ``' Mr'`` match no
rule.  A null never equals a value, so a null status is not ``'Active'`` and
a null date is not the zero date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZERO_DATE = "0000-00-00"
NO_DATE = "\\N"
UNKNOWN_BIRTH_YEAR = "'0000'"
GENDER_CODES = {"Female": 0, "Male": 1}
MARITAL_CODES = {"Single": 0, "Married": 1}
INTEGER = r"^[+-]?[0-9]+$"


def normalize_title(gender: Column, title: Column, marital_status: Column | None = None) -> Column:
    """Title repaired from gender: any male is 'Mr'; a female whose title is
    'Single' becomes 'Miss' and one whose title is 'Married' becomes 'Ms'.

    The female rules test the title field, as the HR system coded them.  Pass
    ``marital_status`` to test the marital status instead."""
    female = gender == "Female"
    basis = title if marital_status is None else marital_status
    return (F.when(gender == "Male", F.lit("Mr"))
            .when(female & (basis == "Single"), F.lit("Miss"))
            .when(female & (basis == "Married"), F.lit("Ms"))
            .otherwise(title))


def reconcile_exit(df: DataFrame) -> DataFrame:
    """Make status, resignation date and inactive date agree; every rule reads
    the original values and the first that matches applies:

    1. status 'Active': both dates become '\\N';
    2. only the resignation date is zero: it takes the inactive date;
    3. only the inactive date is zero: it takes the resignation date;
    4. both zero: status 'Active' and both dates '\\N';
    5. otherwise nothing changes."""
    status, resigned, inactive = F.col("status"), F.col("date_resigned"), F.col("inactive_date")
    active = status.eqNullSafe("Active")
    rz, iz = resigned.eqNullSafe(ZERO_DATE), inactive.eqNullSafe(ZERO_DATE)
    n = F.lit(NO_DATE)
    return df.withColumns({
        "status": F.when(active, status).when(rz & iz, F.lit("Active")).otherwise(status),
        "date_resigned": (F.when(active, n).when(rz & ~iz, inactive).when(iz & ~rz, resigned)
                          .when(rz & iz, n).otherwise(resigned)),
        "inactive_date": (F.when(active, n).when(rz & ~iz, inactive).when(iz & ~rz, resigned)
                          .when(rz & iz, n).otherwise(inactive)),
    })


def encode(c: Column, codes: dict[str, int]) -> Column:
    """Exact-text category code, null for anything unlisted."""
    out = None
    for text, code in codes.items():
        out = (F.when(c == text, F.lit(code)) if out is None
               else out.when(c == text, F.lit(code)))
    return out.otherwise(F.lit(None).cast("int"))


def as_integer(c: Column) -> Column:
    """The text as an integer if it is one (optional sign, digits), else null."""
    return F.when(c.rlike(INTEGER), c.try_cast("int"))


def year_joined(date_joined: Column) -> Column:
    return as_integer(F.substring(date_joined, -4, 4))


def year_resigned(date_resigned: Column) -> Column:
    """0 for '\\N' (not resigned), else the last four characters as a year."""
    return F.when(date_resigned == NO_DATE, F.lit(0)).otherwise(
        as_integer(F.substring(date_resigned, -4, 4)))


def birth_year(year_of_birth: Column) -> Column:
    """The birth year as an integer; the quoted ``'0000'`` marker is unknown."""
    return F.when(year_of_birth != UNKNOWN_BIRTH_YEAR, as_integer(year_of_birth))


def impute_features(df: DataFrame) -> DataFrame:
    """Adds the five imputation features to reconciled employee rows."""
    return df.withColumns({
        "gender_code": encode(F.col("gender"), GENDER_CODES),
        "marital_code": encode(F.col("marital_status"), MARITAL_CODES),
        "year_joined": year_joined(F.col("date_joined")),
        "year_resigned": year_resigned(F.col("date_resigned")),
        "birth_year": birth_year(F.col("year_of_birth")),
    })
