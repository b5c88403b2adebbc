"""One row of each near-duplicate group stays, whatever the ids are."""

from staffline.llm.simhash import drop_near_duplicates

SCHEMA = "doc_id long, text string, _note int"


def test_repeated_ids_and_rows(spark):
    rows = [(1, "one text of its own here", 0), (1, "one text of its own here", 1), (2, "one text of its own here", 2),
            (3, "another text altogether this time", 3), (3, "one text of its own here", 4), (None, "nobody's text", 5),
            (4, None, 6), (5, "", 7), (6, "a third text that stands alone", 8)]
    for shown in (rows, rows[::-1]):
        kept = drop_near_duplicates(spark.createDataFrame(shown, SCHEMA).repartition(3))
        assert kept.columns == ["doc_id", "text", "_note"]
        assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [
            (1, "one text of its own here"), (3, "another text altogether this time"), (6, "a third text that stands alone")]
        assert [r.doc_id for r in kept.collect() if not r.text] == [4]


def test_unique_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(k, f"text number {k // 2} " * 5, k) for k in range(8)], SCHEMA)
    assert sorted(r.doc_id for r in drop_near_duplicates(frame).collect()) == [0, 2, 4, 6]
    assert drop_near_duplicates(frame.limit(0)).count() == 0
