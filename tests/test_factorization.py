"""The factor model's biases, and its predictions of new ratings beside the plain baseline."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkrec.operators import factors as fx
from sparkrec.operators.ratings import train_test


def _rmse(rows) -> float:
    return rows.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]


def test_biases_solve_their_equations(spark):
    """Made-up ratings of two clusters, against a direct solution of the penalized least squares."""
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"cluster": rng.integers(0, 2, 400), "user_id": rng.integers(0, 30, 400),
                         "movie_id": rng.integers(0, 12, 400)}).drop_duplicates()
    rows["rating"] = rng.integers(1, 11, len(rows)) / 2
    means, users, movies = (t.toPandas() for t in fx.learned_biases(spark.createDataFrame(rows), 3.0, 25))
    for cluster, part in rows.groupby("cluster"):
        mu = part["rating"].mean()
        assert means.set_index("cluster")["mu"][cluster] == pytest.approx(mu)
        one = np.hstack([np.eye(30)[part["user_id"]], np.eye(12)[part["movie_id"]]])
        best = np.linalg.solve(one.T @ one + 3 * np.eye(42), one.T @ (part["rating"] - mu))
        for table, key, bias, start in ((users, "user_id", "b_u", 0), (movies, "movie_id", "b_i", 30)):
            mine = table[table["cluster"] == cluster]
            assert set(mine[key]) == set(part[key])
            assert np.allclose(mine[bias], best[start + mine[key].to_numpy()], atol=1e-6)
