"""Learned jobs on the small tables: the singular vectors, the model sweep and genre fallbacks."""

import numpy as np
import pytest

from sparkrec.operators.ratings import train_test
from sparkrec.operators.recommend import genre_top_k
from sparkrec.plans import learned
from sparkrec.plans.common import holdout
from tests.conftest import data_dir


def test_svd_matches_a_dense_one(spark):
    d = data_dir("sf0.001")
    train = train_test(holdout(spark, d))[0].toPandas()
    a = train.pivot(index="movie_id", columns="user_id", values="rating").fillna(0.0)
    u, s, _ = np.linalg.svd(a.to_numpy(), full_matrices=False)
    got = learned.svd_embedding_exact(spark, d).toPandas()
    assert sorted(got["component"].unique()) == list(range(1, 21))
    for c, rows in got.groupby("component"):
        value = rows.set_index("movie_id")["value"].reindex(a.index).to_numpy()
        assert np.allclose(rows["singular_value"], s[c - 1], rtol=1e-6)
        assert value[np.abs(value).argmax()] > 0
        residual = a.to_numpy() @ (a.to_numpy().T @ value) - s[c - 1] ** 2 * value
        assert np.linalg.norm(residual) <= 1e-5 * s[c - 1] ** 3


def test_sweep_scores_every_point(spark):
    rows = learned.memf_sweep(spark, data_dir("sf0.001"), ks=(2, 4), k_primes=(1, 2), penalties=(0.5, 2.0),
                              epochs=2).collect()
    assert len({(r["k"], r["k_prime"], r["penalty"]) for r in rows}) == len(rows) == 8
    assert len({r["n"] for r in rows}) == 1 and all(0 < r["rmse"] < 2 for r in rows)
    single = {(r["k"], round(r["rmse"], 9)) for r in rows if r["k_prime"] == 1}
    assert len(single) == 2  # one cluster has weight 1 whatever the penalty


@pytest.mark.parametrize("max_history", [1, 2])
def test_genre_fallback(spark, max_history):
    # Ratings and catalog made up for the test; movie 5 is not in the catalog.
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    history = spark.createDataFrame([(1, 1), (3, 1), (3, 2), (3, 3), (3, 4), (3, 5), (4, 3)],
                                    "user_id long, movie_id long")
    movies = spark.createDataFrame([(1, "Comedy|War"), (2, "Comedy"), (3, "Drama"), (4, "War|comedy")],
                                   "movie_id long, genres string")
    got = genre_top_k(users, history, movies, 3, max_history).orderBy("user_id", "rank").collect()
    assert [(r["user_id"], r["rank"], r["movie_id"], r["score"]) for r in got] == [
        (1, 1, 4, 1.0), (1, 2, 2, 0.5), (1, 3, 3, 0.0), (2, 1, 1, 0.0), (2, 2, 3, 0.0), (2, 3, 2, 0.0)]
