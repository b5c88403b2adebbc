"""Linking records of the same person; all people are made up."""

import random

from staffline.operators.hierarchy import linked_groups
from staffline.plans.record_linkage import linked_people

SCHEMA = "record_id long, name string, gender string, marital_status string, year_of_birth string, date_joined string"


def people(spark, *rows):
    return {r.record_id: r.person_id for r in linked_people(spark.createDataFrame(list(rows), SCHEMA)).collect()}


def test_slips_and_lost_details(spark):
    known = ("Male", "Single", "1980", "1/2/2010")
    got = people(
        spark, (1, "Ada Marlow", *known), (2, "Ada Marow", *known), (3, "ada Maarlow ", None, "Single", "1980", "1/2/2010"),
        (4, "Ada Malrow", "Male", "Single", None, "1/2/2010"), (5, "Ada Marlew", "Male", "Single", "1980", None),
        (8, "Ida Marlew", "Male", "Single", "1950", None), (9, None, *known), (10, "", *known),
        (11, "Ada Marlow", "Male", None, None, None), (12, "Bo", *known), (13, "Ob", *known), (14, "Bo", *known))
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12, 13: 12, 14: 12}


def test_contradicting_details(spark):
    got = people(spark, (1, "Ada Marlow", "Male", "Single", "1980", "1/2/2010"), (2, "Ada Marlow", "Female", "Single", "1980", "1/2/2010"),
                 (3, "Ada Marlow", "Male", "Married", "1980", None), (4, "Ada Marlow", "Male", "Single", "1981", "1/2/2010"),
                 (5, "Ada Marlow", "Male", "Single", None, "9/9/2010"), (6, "Adam Marlowe", "Male", "Single", "1980", "1/2/2010"))
    assert got == {k: k for k in range(1, 7)}


def test_many_copies_of_one_entry(spark):
    rows = [(k, "Kim Larsen", "Male", "Single", "1980", "1/2/2010") for k in range(5, 3005)]
    got = people(spark, *rows, (1, "Kim Larse", "Male", "Single", None, "1/2/2010"))
    assert set(got.values()) == {1} and len(got) == 3001
    assert people(spark) == {}


def test_groups_equal_a_plain_search(spark):
    made_up = random.Random(3)
    links = [(made_up.randrange(300), made_up.randrange(300)) for _ in range(180)] + [(None, 1), (400 + 1, 400)]
    links += [(k + 1, k) for k in range(500, 560)]
    root = {}
    def find(x):
        root.setdefault(x, x)
        return x if root[x] == x else find(root[x])
    for a, b in links:
        if None not in (a, b) and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: find(x) for x in root}
