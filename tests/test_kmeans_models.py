"""The k-means multi-entity presets, scored on the small tables."""

import numpy as np

from sparkrec.operators.ratings import train_test
from sparkrec.plans import learned
from sparkrec.plans.common import holdout
from tests.conftest import data_dir


def test_kmeans_presets_are_scored_on_the_whole_holdout(spark):
    d = data_dir("sf0.001")
    ratings = train_test(holdout(spark, d))[1].toPandas()["rating"]
    got = learned.kmeans_memf(spark, d).collect()
    assert [r["model"] for r in got] == [p[0] for p in learned.KMEANS_PRESETS]
    assert {r["n"] for r in got} == {len(ratings)}
    # Predicting the scale's middle for every row would err more.
    assert all(r["rmse"] < np.sqrt(((ratings - 2.5) ** 2).mean()) for r in got)
