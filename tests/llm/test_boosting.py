"""Boosted trees on rows of which few differ."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm.boosting import BoostedTrees


def test_one_row_in_many_counts(spark):
    rare = F.col("id") == 77_777
    rows = spark.range(0, 120_000, 1, 4).select(
        F.array(rare.cast("double"), (F.col("id") % 7).cast("double")).alias("x"), rare.alias("y"))
    usual, other = BoostedTrees(rows, rounds=3).score(np.array([[0.0, 1.0], [1.0, 1.0]]))
    assert usual < 0.3 < 0.5 < other
