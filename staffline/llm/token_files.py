"""Token-id files: one ORC row per document, in ascending document id order.

ORC stores the ids with integer run-length encoding, a row index per few
thousand documents and a Bloom filter on the document id, so a reader can
take stripes in parallel and skip those that cannot hold the ids it wants.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.tables import read_corpus
from staffline.llm.tokens import id_bytes, ids_column, vocabulary_path, word_encoder
from staffline.session import job_folder

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``; other columns are ignored) into ``path``.

    Files follow each other by document id and are sorted inside.  Columns:
    ``shard`` (number of the file), ``doc_id``, ``shard_start`` (ids before the
    document in its file), ``n_tokens`` and ``tokens``, which end in ``end_id``.
    A null or empty text has only the end id; rows with equal ids stay apart,
    rows without id come first; an empty table makes an empty folder of files."""
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        encoder, shard, start = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encoder.encode(t) + end for t in batch.column("text").to_pylist()]
            counts, starts = [len(x) // 4 for x in ids], []
            for n in counts:
                starts.append(start)
                start += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(ids), pa.int32()), batch.column("doc_id"),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), ids_column(ids)],
                ["shard", "doc_id", "shard_start", "n_tokens", "tokens"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "shard int, doc_id long, shard_start long, n_tokens long, tokens array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of token-id files, with ``start``: the ids of
    all documents before each one.  A filter on ``doc_id`` reaches the files."""
    rows = spark.read.schema(
        "shard int, doc_id long, shard_start long, n_tokens long, tokens array<int>").orc(path)
    # One row per file: the ids in all files before it.
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return (rows.join(F.broadcast(base), "shard")  # as small as the list of files
            .select("doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"))


def with_checksum(rows: DataFrame) -> DataFrame:
    """``rows`` with the CRC-32 of each row's ``tokens`` instead of the ids themselves."""
    kept = [f for f in rows.schema if f.name != "tokens"]

    def digest(batches):
        for batch in batches:
            crcs = [zlib.crc32(x) for x in id_bytes(batch.column("tokens"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(crcs, pa.int64())],
                [f.name for f in kept] + ["ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(digest, f"{schema}, ids_crc32 long")


def token_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token-id files, reads them back and returns each
    document's place, length and checksum: ``doc_id, start, n_tokens, ids_crc32``."""
    path = job_folder(spark, "token_files")
    write_token_files(read_corpus(spark, base_dir, "documents"), path, vocabulary_path())
    return with_checksum(read_token_files(spark, path))
