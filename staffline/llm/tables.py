"""Reading corpus tables, storing intermediate ones and splitting off test rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.session import stored
from staffline.sources.tables import table_path

__all__ = ["crc_bucket", "hash_fraction", "keep_texts", "labelled_sample", "read_corpus",
           "small_batches", "stored"]


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Corpus table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in pieces of at most ``rows`` rows, so a Python worker turns few
    texts into objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def keep_texts(docs: DataFrame, wanted: Callable[[list[str | None]], Sequence[bool]]) -> DataFrame:
    """``docs`` for whose ``text`` ``wanted`` says yes; rows are filtered where they
    are read, without a shuffle."""
    def scan(batches):
        for batch in small_batches(batches):
            yield batch.filter(pa.array(wanted(batch.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(scan, docs.schema)


def crc_bucket(key: Column, buckets: int) -> Column:
    """A stable bucket of ``key`` written as text, from 0 to ``buckets - 1``."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def hash_fraction(*keys: Column) -> Column:
    """A stable pseudo-random number from 0 to 1 per key, for repeatable samples."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / F.lit(float(1 << 30))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` labelled documents of each class, for fitting a model.

    Returns ``doc_id, text, label, weight``; ``weight`` says how many labelled
    documents a sampled one stands for, so class shares survive the sampling.
    Documents are picked by a hash of their id.  Null labels are left out, and
    of several labels for one document the largest counts.  The picked ids, some
    ``per_class`` a class for any corpus, are broadcast, so no text is shuffled."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    keep = F.lit(None).cast("double")
    for value, n in sizes.items():
        keep = F.when(F.col("label") == value, min(1.0, per_class / n)).otherwise(keep)
    picked = known.withColumn("keep", keep).where(hash_fraction(F.col("doc_id")) < F.col("keep"))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "text", "label", (1 / F.col("keep")).alias("weight")))
