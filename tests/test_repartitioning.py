"""Results do not depend on how Spark partitions the work."""

import pytest

from souq.functions.ids import with_new_ids
from souq.plans import listings, processing


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "job",
    [
        listings.order_list,
        listings.product_catalog,
        listings.unread_notifications,
        listings.orders_by_user,
        processing.place_order_requests_serial,
    ],
    ids=lambda j: j.__name__,
)
def test_same_result_with_other_partition_counts(spark, sf_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(_rows(job(spark, sf_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_new_ids_do_not_depend_on_partitions(spark):
    table = spark.createDataFrame([(5,), (-3,)], "id bigint")
    rows = spark.createDataFrame([(f"n{i % 40}", i if i % 7 else None) for i in range(300)], "name string, n bigint")
    numbered = [sorted(map(repr, with_new_ids(rows.repartition(n), table).collect())) for n in (1, 5, 8)]
    assert numbered[0] == numbered[1] == numbered[2]
    ids = [r.id for r in with_new_ids(rows, table).collect()]
    assert len(set(ids)) == 300 and max(ids) == -4
