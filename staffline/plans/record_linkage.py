"""Finding people entered twice, with a slip in the name or details missing.

Two names that differ by one slip of the keyboard (a letter left out, added,
replaced or swapped with its neighbour) become equal once the right letter is
left out of each.  So every record is listed under its name without each of
its letters, together with the details it shares with a second entry: birth
year and joining date, or one of them where the other is missing.  Only records
that meet there are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.operators.hierarchy import linked_groups
from staffline.session import stored

DETAILS = ["year_of_birth", "date_joined"]
#: Compared where both records have them, but too coarse to look records up by.
COARSE = ["gender", "marital_status"]


def one_slip(a: Column, b: Column) -> Column:
    """Whether two names are equal but for one slip."""
    letters = [F.array_sort(F.split(name, "")) for name in (a, b)]
    apart = F.levenshtein(a, b)
    return (apart <= 1) | ((apart == 2) & (letters[0] == letters[1]))


def record_links(people: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different records held to be the same person.

    Their names are one slip apart or equal, no detail contradicts, and birth
    year or joining date agree.  ``people`` has ``record_id, name`` and the details, no two
    rows alike in these, so few share a key."""
    without = F.expr("transform(sequence(0, length(name)), k -> xxhash64(if(k = 0, name, overlay(name placing '' from k for 1))))")
    keys = stored(people.withColumn("key", F.explode(F.array_distinct(without))), "record_keys")
    mine = keys.select(*[F.col(c).alias(f"a_{c}") for c in keys.columns])
    found = []
    for missing in (None, *DETAILS):  # what the record looked up for lacks
        meet = F.col("a_key") == F.col("key")
        for d in DETAILS:
            meet = meet & (F.col(f"a_{d}").isNull() if d == missing else F.col(f"a_{d}") == F.col(d))
        for c in COARSE:
            meet = meet & F.coalesce(F.col(f"a_{c}") == F.col(c), F.lit(True))
        found.append(mine.join(keys, meet & (F.col("a_record_id") != F.col("record_id")))
                     .where(one_slip(F.col("a_name"), F.col("name"))).select(F.col("a_record_id").alias("a"), F.col("record_id").alias("b")))
    return reduce(DataFrame.union, found).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked_people(records: DataFrame) -> DataFrame:
    """``record_id, person_id`` of each record: the smallest record of the same person.

    ``records`` has ``record_id, name, gender, marital_status, year_of_birth, date_joined``;
    names are compared without case and outer blanks.  Records alike in all of it are
    one person and compared as one; one without a name, or without both birth year
    and joining date, is linked to no other."""
    details = [*DETAILS, *COARSE]
    name = F.lower(F.btrim("name"))
    can_link = (name != "") & F.coalesce(*DETAILS).isNotNull()
    named = stored(records.select("record_id", name.alias("name"), *details, F.when(
        can_link, F.to_json(F.struct(name.alias("name"), *details))).alias("entry")), "records")
    entries = stored(named.where("entry is not null").groupBy("entry", "name", *details)
                     .agg(F.min("record_id").alias("record_id")), "record_entries")
    groups = linked_groups(record_links(entries.drop("entry")))
    people = (entries.join(groups, F.col("record_id") == F.col("node"), "left")
              .select("entry", F.coalesce("group", "record_id").alias("person_id")))
    return named.join(people, "entry", "left").select("record_id", F.coalesce("person_id", "record_id").alias("person_id"))
