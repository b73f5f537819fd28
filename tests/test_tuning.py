"""The tuned model: its trials are recorded, its choice is scored, its recommendations keep their promises."""

import os
from collections import defaultdict

from shelfwise.plans import recommendations as rec
from shelfwise.sources.tables import load_request_ratings


def test_tuned_recommendations_and_their_report(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    rows = rec.tuned_recommendations(spark, root, f"{scratch_dir}/report").collect()
    trials = spark.read.parquet(f"{scratch_dir}/report").orderBy("trial").collect()

    assert [(t["rank"], t["reg"], t["iterations"]) for t in trials] == [
        (rank, reg, n) for rank in (8, 12) for reg in (0.1, 10.0) for n in (10, 20)]
    chosen = [t for t in trials if t["chosen"]]
    assert [t["trial"] for t in chosen] == [min(trials, key=lambda t: (t["validation_rmse"], t["trial"]))["trial"]]
    assert chosen[0]["test_rmse"] > 0 and chosen[0]["baseline_rmse"] > 0 and chosen[0]["improvement_pct"] is not None
    assert all(t["test_rmse"] is None and t["baseline_rmse"] is None for t in trials if not t["chosen"])

    seeded = {(r["request_id"], r["product_id"]) for r in load_request_ratings(spark, root).collect()}
    lists = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["request_id"], r["rank"])):
        assert (r["request_id"], r["product_id"]) not in seeded
        lists[r["request_id"]].append(r)
    assert lists
    for found in lists.values():
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1)) and len(found) <= 50
        assert all(a["prediction"] >= b["prediction"] for a, b in zip(found, found[1:]))
