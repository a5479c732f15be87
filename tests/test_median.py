"""The exact median against Python's own."""

import math
import random
import statistics

import pytest

from careflow.operators.median import exact_median

rng = random.Random(1)
CASES = [[], [None], [5.0], [1.0, 2.0], [3.0, 3.0, 3.0, 7.0], [1.0, 1.0, 2.0, 2.0], [-1e308, 1e308, 0.0], [1e-300, 1e-299, 5.0, 1e300],
         [rng.gauss(20, 5) for _ in range(5001)], [rng.gauss(20, 5) for _ in range(5000)] + [None] * 99,
         [1e9] + [rng.random() for _ in range(3000)], [-math.inf, 1.0, 2.0, math.inf, math.inf]]


@pytest.mark.parametrize("values", CASES, ids=range(len(CASES)))
def test_equals_the_median_of_a_list(spark, values):
    known = [v for v in values if v is not None]
    found = exact_median(spark.createDataFrame([(v,) for v in values], "x double"), "x")
    assert found == (statistics.median(known) if known else None)


def test_not_a_number_counts_as_largest(spark):
    df = spark.createDataFrame([(1.0,), (math.nan,), (2.0,)], "x double")
    assert exact_median(df, "x") == 2.0
    assert math.isnan(exact_median(df.union(df.where("isnan(x)")), "x"))
