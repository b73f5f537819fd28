"""The pairs found within common signatures, on sets of numbers made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import shingle_join as sj


@pytest.mark.parametrize("lots", [1, 3])
def test_pairs_of_a_signature_equal_comparing_every_two_sketches(spark, lots):
    rng = np.random.default_rng(3)
    rows = []
    for signature in range(40):
        base = rng.integers(0, 2**63, int(rng.choice([3, 60, 130, 250, 257, 500, 1100, 2100])), dtype=np.uint64)
        for i in range(signature % 17 + 1):
            changed = int(len(base) * rng.choice([0, 0.05, 0.1, 0.5, 1]))
            elements = np.concatenate([base[changed:], rng.integers(0, 2**63, changed + i % 3, dtype=np.uint64)])
            rows.append((signature, 100 * signature - 7 * i, len(elements), i // 2, sj.parity_sketch(elements, True).tolist(), lots))
    posted = spark.createDataFrame(rows, "signature long, set_key long, size long, part long, sketch array<bigint>, n_lots long")
    a, b = (posted.drop("n_lots").toDF("signature", side, *(f"{side}_{c}" for c in ("size", "part", "sketch"))) for side in "ab")
    want = a.join(b, "signature").where((F.col("a") < F.col("b")) & (F.col("a_part") != F.col("b_part")) & sj._may_link(80))
    want = {tuple(r) for r in want.select("a", "b", "a_size", "b_size").collect()}
    got = [tuple(r) for r in sj._pairs_within(posted, 80).collect()]
    assert len(want) > 50 and len(got) == len(want) and set(got) == want
