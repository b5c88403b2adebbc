"""CSV exchange: headered files with ``NA`` for missing values.

Text is written exactly as held: quotes are doubled inside quoted fields and
leading or trailing blanks are kept (Spark trims them on write by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructField, StructType

NA = "NA"
LIST_SEPARATOR = ";"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "multiLine": "true"}
# What a cell without a value may hold, as common data-frame tools write it.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
           "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def _plain(number: Column) -> Column:
    """A number's text without exponent; one too long for that keeps it."""
    long = F.regexp_replace(number.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(number.contains("E"), F.coalesce(long, number)).otherwise(number)


def as_csv_text(df: DataFrame, decimals: int | None = None) -> DataFrame:
    """Every column as text: arrays joined with ``;``, doubles in plain decimal
    form with all their digits, or with ``decimals`` places; whole numbers as they are."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, ArrayType):
            c = F.array_join(c, LIST_SEPARATOR)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            c = c.cast(f"decimal(38,{decimals})").cast("string") if decimals is not None else _plain(c.cast("string"))
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, decimals: int | None = None) -> None:
    """Write ``df`` as a headered CSV folder with ``NA`` for nulls (the folder must not exist)."""
    (as_csv_text(df, decimals).write.options(**CSV_OPTIONS)
     .option("nullValue", NA).csv(path))


# Spark's CSV reader turns fields equal to its null token into nulls, and its
# default token is the empty string; a NUL character never occurs in the files,
# so with it as the token every field, empty ones included, stays text.
NO_NULL_TOKEN = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headered CSV folder with every field as text: ``NA`` stays
    ``NA`` and an empty field stays an empty string."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false")
            .option("nullValue", NO_NULL_TOKEN).csv(path))


#: What a field can be read as, the narrowest first; dates and all else are text.
BOOLEAN_TEXT = ("True", "TRUE", "true", "False", "FALSE", "false")
WHOLE_NUMBER = r"[+-]?[0-9]+"
DECIMAL_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_BOOLEAN, _WHOLE, _DECIMAL, _TEXT = 1, 2, 4, 8


def _field(name: str) -> Column:
    """The text of a field, null if it holds one of ``MISSING``."""
    c = F.col(f"`{name}`")
    return F.when(~c.isin(*MISSING), c)


def _number(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t\n\r\f\v"))


def column_types(raw: DataFrame) -> DataFrame:
    """``column_name, data_type, null_count`` of each column of text fields.

    The type is the first of ``boolean``, ``bigint`` and ``double`` that every field
    with a value can be read as, else ``string``; blanks around a number don't
    matter.  A column without any value is ``double``.  One pass over all rows
    notes which kinds of field each column has, so files and their order don't matter."""
    notes = []
    for name in raw.columns:
        c = _field(name)
        kind = (F.when(c.isin(*BOOLEAN_TEXT), _BOOLEAN)
                .when(_number(c).rlike(f"^{WHOLE_NUMBER}$") & _number(c).try_cast("long").isNotNull(), _WHOLE)
                .when(_number(c).rlike(f"^{DECIMAL_NUMBER}$"), _DECIMAL).when(c.isNotNull(), _TEXT))
        notes.append(F.struct(F.lit(name).alias("column_name"), F.coalesce(F.bit_or(kind), F.lit(0)).alias("kinds"),
                              F.count_if(c.isNull()).alias("null_count")))
    kinds = F.col("kinds")
    found = (F.when(kinds == _BOOLEAN, "boolean").when(kinds == _WHOLE, "bigint")
             .when(kinds.isin(0, _DECIMAL, _DECIMAL | _WHOLE), "double").otherwise("string"))
    return (raw.agg(F.array(*notes).alias("notes")).select(F.inline("notes"))
            .select("column_name", found.alias("data_type"), "null_count"))


def found_types(raw: DataFrame) -> list[Row]:
    """What ``column_types`` finds, fetched as one aggregate row with an entry per column."""
    found = column_types(raw)
    return found.agg(F.collect_list(F.struct(*found.columns))).first()[0]


#: Files above this many bytes are searched for line breaks inside fields before they are read.
LARGE_FILE = 128 * 1024 * 1024
# A line that is a whole record: fields quoted from end to end, or without any quote.
_FIELD = r'(?:"(?:[^"\r]|"")*+"|[^",\r]*+)'
WHOLE_RECORD = rf"^(?![\x00-\x20]+\z){_FIELD}(?:,{_FIELD})*+\r?\z"


def every_line_is_a_record(spark: SparkSession, path: str) -> bool:
    """Whether no field of the CSV files holds a line break, told from all their lines.

    Lines that could be read in two ways, such as those with a quote inside an
    unquoted field or with mixed line ends, count as if they held one."""
    line = F.col("value")
    returns = line.endswith("\r")
    whole, same_ends = spark.read.text(path, lineSep="\n").agg(
        F.bool_and(line.rlike(WHOLE_RECORD)), F.bool_and(returns) == F.bool_or(returns)).first()
    return bool(whole and same_ends)


def read_csv_fields(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headered CSV export with every field as text, columns named by the header.

    A file whose fields hold line breaks is read by one task, others are split among
    tasks.  Only files above ``LARGE_FILE`` are searched for line breaks, which reads
    them once more; ``multi_line=False`` says that there are none."""
    if multi_line:
        large = spark.read.format("binaryFile").load(path).where(F.col("length") > LARGE_FILE)
        multi_line = large.select("length").isEmpty() or not every_line_is_a_record(spark, path)
    return (spark.read.options(**CSV_OPTIONS | {"multiLine": str(multi_line).lower()}).option("inferSchema", "false")
            .option("nullValue", NO_NULL_TOKEN).csv(path))


def read_table_csv(spark: SparkSession, path: str, schema: StructType | None = None,
                   multi_line: bool = True) -> DataFrame:
    """Read a headered CSV export into a declared schema, matching columns by
    header name (any order, extra columns ignored); cells that hold one of
    ``MISSING`` become null and text that does not fit the declared type becomes null.

    Without a ``schema`` all columns are kept and get the types that
    ``column_types`` finds, which reads the files once more."""
    raw = read_csv_fields(spark, path, multi_line)
    if schema is None:
        return with_types(raw, found_types(raw))
    return raw.select(*[_field(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def with_types(raw: DataFrame, found: list[Row]) -> DataFrame:
    """Text fields as the types that ``found_types`` names for their columns."""
    types = {r["column_name"]: r["data_type"] for r in found}
    return raw.select(*[(_field(name) if kind in ("string", "boolean") else _number(_field(name))).cast(kind).alias(name)
                        for name, kind in ((name, types[name]) for name in raw.columns)])
