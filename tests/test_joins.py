"""Lookups that spread busy keys give what a plain left join gives."""

from shop_support import rows_of_spark
from souq.functions import joins


def test_spread_lookup_equals_a_left_join(spark, monkeypatch):
    # Two keys count as busy here; one key is missing from the lookup, and some rows have none.
    monkeypatch.setattr(joins, "BUSY_KEYS", 2)
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else 1 if i % 2 else i % 7) for i in range(300)], "id long, who long")
    people = spark.createDataFrame([(i, f"name {i}") for i in range(6)], "who long, name string")
    got = joins.spread_lookup(rows, people, "who", by="id", copies=4)
    want = rows.join(people, "who", "left")
    assert got.columns == want.columns
    assert rows_of_spark(got) == rows_of_spark(want)
    assert joins.spread_lookup(rows.limit(0), people, "who", by="id").count() == 0
