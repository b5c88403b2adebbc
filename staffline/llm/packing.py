"""Packing tokenised documents into training sequences of a fixed length.

Best-two-fit works on how many pieces there are of each length, which is at
most one number per length however large the corpus is.  A sequence is filled
greedily with the longest pieces that fit; then its smallest piece gives way
to two others if they fill the gap more tightly.  The same filling is repeated
as long as its lengths last.  Pieces are then dealt to the planned places by
their rank among those of equal length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.tables import read_corpus, small_batches, stored
from staffline.llm.token_files import with_checksum
from staffline.llm.tokens import ids_column, vocabulary_path, word_encoder

SEQUENCE_LENGTH = 4096


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Places for ``counts[n]`` pieces of each length ``n`` up to the last index.

    Each row deals the pieces of one length from rank ``first_rank`` on:
    ``per_bin`` to every sequence from ``first_bin`` on, side by side from
    position ``offset``."""
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    left[0] = 0
    lengths = np.arange(capacity + 1)
    dealt, rows, bins = np.zeros(capacity + 1, np.int64), [], 0
    remaining = int(left.sum())
    fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))  # longest piece left up to each length
    while remaining:
        held, gap = Counter(), capacity
        now = fits
        while gap and (n := int(now[gap])):
            many = min(int(left[n]) - held[n], gap // n)
            held[n] += many
            gap -= many * n
            if held[n] == left[n]:
                now = np.maximum.accumulate(np.where((left > 0) & ~np.isin(lengths, [k for k in held if held[k] == left[k]]), lengths, 0))
        if gap:
            smallest = min(held)
            room = gap + smallest
            free = left.copy()
            for n, many in held.items():
                free[n] -= many
            free[smallest] += 1
            open_to = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = lengths[1:room][free[1:room] > 0]
            second = open_to[room - first]
            alone = (second == first) & (free[first] < 2)
            second[alone] = open_to[first[alone] - 1]
            total = np.where(second > 0, first + second, 0)
            if len(total) and total.max() > smallest:
                best = int(total.argmax())
                held[smallest] -= 1
                held[int(first[best])] += 1
                held[int(second[best])] += 1
        held = {n: many for n, many in sorted(held.items(), reverse=True) if many}
        repeats = min(int(left[n]) // many for n, many in held.items())
        offset = 0
        for n, many in held.items():
            rows.append((n, int(dealt[n]), many, bins, offset))
            dealt[n] += many * repeats
            left[n] -= many * repeats
            remaining -= many * repeats
            offset += n * many
        bins += repeats
        if any(left[n] == 0 for n in held):
            fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
    return pd.DataFrame(rows, columns=["length", "first_rank", "per_bin", "first_bin", "offset"])


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH,
                 end_id: int = 1) -> DataFrame:
    """The documents' ids, each ending in ``end_id``, cut only where a document
    is longer than ``capacity``.

    Columns: ``doc_id, piece, start, length, tokens`` and ``task, task_rank``,
    the piece's number among those of its length in its task.  Store the result
    before packing it, so these numbers stay fixed.  A null or empty text gives
    one piece with only the end id."""
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        encoder, task, seen = word_encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in small_batches(batches):
            rows, ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                encoded = encoder.encode(text) + end
                for k, at in enumerate(range(0, len(encoded), 4 * capacity)):
                    ids.append(encoded[at:at + 4 * capacity])
                    n = len(ids[-1]) // 4
                    rows.append((doc_id, k, at // 4, n, task, seen[n]))
                    seen[n] += 1
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)] + [ids_column(ids)],
                ["doc_id", "piece", "start", "length", "task", "task_rank", "tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, task int, "
                             "task_rank long, tokens array<int>"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH,
                counted: DataFrame | None = None) -> DataFrame:
    """Stored ``pieces`` with their ``sequence_id`` and ``offset`` in it.

    Every piece gets one place; a sequence is filled from 0 without gaps.
    ``counted`` may name the same pieces without their tokens, for counting."""
    per_task = (counted or pieces).groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts).sort_values(["length", "first_rank"])
    table = {c: plan[c].to_numpy(np.int64) for c in plan}
    keys = (table["length"] << 48) + table["first_rank"]

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        n, r = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = np.searchsorted(keys, (n << 48) + r, side="right") - 1
        bin_, slot = np.divmod(r - table["first_rank"][row], table["per_bin"][row])
        return pd.DataFrame({"sequence_id": table["first_bin"][row] + bin_,
                             "offset": table["offset"][row] + slot * n})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so its size is known: while it is small, no tokens are shuffled to meet it.
    base = stored(per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")), "piece_ranks")
    return (pieces.join(base, ["length", "task"])
            .withColumn("place", place("length", F.col("base") + F.col("task_rank")))
            .select(*[c for c in pieces.columns if c not in ("task", "task_rank")], "place.*"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its token ids in order and the documents in it."""
    return (packed.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "tokens"))).alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                    F.flatten("parts.tokens").alias("tokens")))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``docs`` tokenised, cut and packed: ``doc_id, piece, start, length, tokens,
    sequence_id, offset``."""
    pieces = stored(token_pieces(docs, vocabulary, capacity), "token_pieces")
    return pack_pieces(pieces, capacity)


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces with their place and the checksum of their ids."""
    docs = read_corpus(spark, base_dir, "documents")
    pieces = stored(token_pieces(docs, vocabulary_path()), "token_pieces")
    packed = pack_pieces(with_checksum(pieces), counted=pieces)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
