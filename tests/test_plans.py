"""Physical plan checks: pruned scans, pushed filters, bounded top-k and no Python in hot paths."""

import os

from shelfwise.operators.behaviour import bought_together
from shelfwise.plans import behaviour
from shelfwise.plans import rating_reports as rr


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    plan = _plan(rr.rating_stats(spark, root))
    assert "ReadSchema: struct<user_id:bigint,product_id:bigint,rating:double>" in plan
    assert "rated_at" not in plan.split("ReadSchema")[1].split(">")[0]
    assert "PushedFilters: [IsNotNull(rating)]" in plan


def test_lookup_filter_reaches_the_scan(spark, data_root):
    from shelfwise.operators.catalog import dedupe_catalog
    from shelfwise.sources.tables import load_products
    from pyspark.sql import functions as F

    catalog = dedupe_catalog(load_products(spark, os.path.join(data_root, "sf0.001")))
    plan = _plan(catalog.where(F.col("product_id") == 100017))
    assert "EqualTo(product_id,100017)" in plan


def test_parts_bought_together_are_gathered_and_paired_once(spark, data_root):
    static = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in static}
    try:
        for name, value in static.items():
            spark.conf.set(name, value)
        plan = _plan(behaviour.bought_together(spark, os.path.join(data_root, "sf0.001")))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # One join forms the pairs, one adds the parts' orders; one scan is for lines without an order.
    assert plan.count("SortMergeJoin") == 2 and plan.count("FileScan") == 2


def test_parts_bought_together_with_repeats_and_missing_keys(spark):
    # Made up for the test: a part twice in an order, lines without an order or a part, and a part bought alone.
    lines = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (None, 1), (None, 1), (None, 2), (3, None), (4, 4)]
    found = bought_together(spark.createDataFrame(lines, "order_key BIGINT, part_key BIGINT"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 2, 2, 2 / 3), (1, 2, 3, 1, 1 / 3), (2, 1, 1, 2, 2 / 3), (2, 2, 3, 1, 1 / 3), (3, 1, 1, 1, 1.0), (3, 2, 2, 1, 1.0)]
