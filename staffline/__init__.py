"""staffline: cleaning and summarising workforce data with Spark.

The package takes an HR system's raw exports (staff master, daily attendance,
payslips, leave requests, a holiday calendar and a pay-component glossary),
removes orphaned and invalid records, reports what it removed, repairs
inconsistent employee attributes, fills missing demographics by exact
nearest-neighbour imputation and builds one profile row per employee.

Every job is a plain DataFrame plan: Column expressions for the cleaning
rules, joins and aggregates for the summaries, Structured Streaming for the
incremental feeds.

Layout:

- ``functions``: Column-level cleaning rules (parsing, rounding, encodings).
- ``sources``: declared schemas, table and CSV readers and writers.
- ``operators``: reusable DataFrame operators (key checks, quality reports,
  outlier fences, nearest-neighbour imputation, hierarchy walks).
- ``plans``: the jobs, each a function of ``(spark, base_dir)`` that reads
  the tables in ``base_dir`` and returns a DataFrame.
- ``streaming``: the Structured Streaming jobs.
"""

__version__ = "0.1.0"
