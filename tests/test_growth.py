"""How work is dealt out over tasks, on small tables made up for the test."""

import math

import pytest
from shelfwise.models.rank1 import fit_rank1, fit_trials
from shelfwise.operators.prepare import unseen_candidates


def test_unseen_pairs_are_made_in_all_tasks_and_never_shuffled(spark):
    requests = spark.createDataFrame([(r, p) for r in range(200) for p in (r % 7, 99, None)], "request_id LONG, product_id LONG")
    catalog = spark.createDataFrame([(p,) for p in range(10)], "product_id LONG")
    found = unseen_candidates(requests, catalog)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == 200 * 9 and set(got) == {(r, p) for r in range(200) for p in range(10) if p != r % 7}
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_rank1_trials_fitted_together_equal_separate_fits(spark):
    ratings = spark.createDataFrame(
        [(u, p, float((u * p) % 5 + 1)) for u in range(12) for p in range(9) if (u + p) % 3] + [(1, 1, 4.0)],
        "user_id LONG, product_id LONG, rating DOUBLE")
    trials = [(0.1, 2), (10.0, 1), (0.1, 4), (10.0, 3)]
    fitted = fit_trials(ratings, trials)
    for k, (reg, iterations) in enumerate(trials):
        alone = fit_rank1(ratings, reg=reg, iterations=iterations)
        for together, single, key, f in ((fitted.user_factors, alone.user_factors, "user_id", "u"),
                                         (fitted.product_factors, alone.product_factors, "product_id", "v")):
            got = {r[key]: r[f"{f}{k}"] for r in together.collect()}
            assert got == pytest.approx({r[key]: r[f] for r in single.collect()}, rel=1e-12)
        alone.release()
    fitted.release()
