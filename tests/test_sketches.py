"""The approximate reports keep their stated error bounds against exact answers."""

import math
import os

import pytest

from shelfwise.plans import rating_reports as rr
from shelfwise.sources.tables import load_ratings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sketch_reports_stay_within_their_bounds(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = load_ratings(spark, root, ["user_id", "product_id", "rating"]).collect()
    n = len(rows)
    per_product = {}
    for r in rows:
        per_product.setdefault(r["product_id"], []).append(r["rating"])

    got = {r["product_id"]: r["est_count"] for r in rr.approx_product_popularity(spark, root).collect()}
    assert {p for p, v in per_product.items() if len(v) >= 0.01 * n} <= set(got)
    assert not {p for p, v in per_product.items() if len(v) < 0.005 * n} & set(got)
    assert all(abs(got[p] - len(per_product[p])) <= 0.001 * n for p in got)

    stats = rr.approx_rating_stats(spark, root).first()
    assert stats["n_ratings"] == n
    assert abs(stats["n_users"] / len({r["user_id"] for r in rows}) - 1) <= 0.05
    assert abs(stats["n_products"] / len(per_product) - 1) <= 0.05

    for row in rr.approx_rating_quantiles(spark, root).collect():
        values = sorted(per_product[row["product_id"]])
        assert row["n_ratings"] == len(values)
        tol = math.ceil(0.01 * len(values))
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == row[col]]
            assert any(abs(k - target) <= tol for k in ranks)
