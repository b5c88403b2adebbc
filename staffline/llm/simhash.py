"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints with at most two different bits are found through a
ring of five segments: some segment starts a chain whose differences stay
within its share of the budget after every step (0, 0, 1, 1, 2 bits).  So the
first two segments are equal and make a join key, and the next ones prune
candidates before all bits are compared.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staffline.llm.components import connected_components
from staffline.llm.tables import read_corpus, small_batches, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = (13, 13, 13, 13, 12)
#: Keys shared by more fingerprints than this are matched without forming pairs.
PAIRED_KEY = 32

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The signed 64-bit fingerprint of a whole text; 0 if it has no word."""
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    grams = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(seed)), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    if len(octets) < 256:
        ones = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(octets), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` of every document; null, empty and blank texts have ``fp`` 0."""
    def scan(batches):
        for batch in small_batches(batches):
            found = [text_fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, "doc_id long, fp long"))


def _turned(fp: Column, by: int) -> Column:
    """The 64 bits turned so that bit ``by`` comes first."""
    return fp if not by else F.shiftrightunsigned(fp, by).bitwiseOR(F.shiftleft(fp, 64 - by))


def _low(bits: int) -> Column:
    return F.lit((1 << bits) - 1)


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` at most two bits apart.

    Fingerprints that share a rare key are compared in pairs.  For keys that
    many share, every fingerprint is listed under itself and its 64 one-bit
    changes: any two listed together are at most two bits apart, and any two
    that close are listed together somewhere, at most 65 in one place."""
    starts = [sum(SEGMENTS[:k]) for k in range(5)]
    widths = [SEGMENTS[k] + SEGMENTS[(k + 1) % 5] for k in range(5)]
    keys = fps.select("fp", F.inline(F.array(*[
        F.struct(F.lit(k).alias("ring"), _turned(F.col("fp"), at).bitwiseAND(_low(w)).alias("key"))
        for k, (at, w) in enumerate(zip(starts, widths))])))
    sizes = keys.groupBy("ring", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(sizes, ["ring", "key"]), "fingerprint_keys")

    # Bits of the third, and of the third and fourth segments of each chain.
    chain = [((1 << SEGMENTS[(k + 2) % 5]) - 1, (1 << (SEGMENTS[(k + 2) % 5] + SEGMENTS[(k + 3) % 5])) - 1)
             for k in range(5)]
    a, b = (shared.where(F.col("n") <= PAIRED_KEY).alias(x) for x in "ab")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    within = F.lit(False)
    for k in range(5):
        rest = F.shiftrightunsigned(_turned(differ, starts[k]), widths[k])
        within = within | ((F.col("a.ring") == k)
                           & (F.bit_count(rest.bitwiseAND(F.lit(chain[k][0]))) <= 1)
                           & (F.bit_count(rest.bitwiseAND(F.lit(chain[k][1]))) <= 1))
    pairs = (a.join(b, (F.col("a.ring") == F.col("b.ring")) & (F.col("a.key") == F.col("b.key"))
                    & (F.col("a.fp") < F.col("b.fp")) & within & (F.bit_count(differ) <= MAX_BITS))
             .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))

    crowded = shared.where(F.col("n") > PAIRED_KEY).select("fp").distinct()
    changes = F.array(F.lit(0).cast("long"), *[F.lit((1 << k) - (1 << 64 if k == 63 else 0)).cast("long") for k in range(64)])
    meetings = (crowded.select("fp", F.explode(changes).alias("change"))
                .groupBy(F.col("fp").bitwiseXOR(F.col("change")).alias("meeting"))
                .agg(F.min("fp").alias("a"), F.collect_list("fp").alias("all")).where(F.size("all") > 1))
    return pairs.union(meetings.select("a", F.explode("all").alias("b")).where("a <> b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp, component_id`` for every document.

    The component is the smallest ``doc_id`` reachable over fingerprints at
    most two bits apart.  Documents without words share the fingerprint 0 and
    are linked like any others; repeated rows are kept."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    classes = connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fp")
    named = distinct.join(classes, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    roots = stored(named.join(names, "component").select("fp", "component_id"), "fingerprint_classes")
    return prints.join(roots, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the
    smallest id; a document without ``doc_id`` is left out.

    The ids to drop are stored first, so a short list of them is broadcast and
    no text is shuffled.  Rows that share an id are told apart by fingerprint."""
    groups = stored(near_duplicate_groups(docs), "near_duplicate_groups")
    first = F.col("doc_id") == F.col("component_id")
    listed = stored(groups.groupBy("doc_id").agg((F.count(F.lit(1)) > 1).alias("repeated"), F.bool_and(first).alias("stays"))
                    .where("repeated or not stays"), "listed_documents")
    alone = docs.where(F.col("doc_id").isNotNull()).join(listed, "doc_id", "left_anti").select(docs.columns)
    if listed.where("repeated").isEmpty():
        return alone

    def scan(batches):
        for batch in batches:
            found = [text_fingerprint(t) for t in batch.column("text").to_pylist()]
            yield batch.append_column("_fp", pa.array(found, pa.int64()))

    shared = docs.join(listed.where("repeated"), "doc_id", "left_semi").select(docs.columns)
    kept = groups.where(first).groupBy("doc_id").agg(F.min("fp").alias("_fp"))
    return alone.union(shared.mapInArrow(scan, StructType([*shared.schema.fields, StructField("_fp", LongType())]))
                       .join(kept, ["doc_id", "_fp"], "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
