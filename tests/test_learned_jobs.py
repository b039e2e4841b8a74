"""Laws of the jobs that fit models: what they return must agree with the ratings and with each other."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrec.operators.catalog import genre_clusters
from sparkrec.operators.membership import genre_rank
from sparkrec.operators.ratings import train_test
from sparkrec.plans import learned
from sparkrec.plans.common import holdout, valid
from sparkrec.sources.tables import read_genre_rows
from tests.conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def sides(spark):
    return [side.toPandas() for side in train_test(holdout(spark, data_dir(SMALL)))]


def _rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_movie_vectors_and_their_clusters(spark, sides):
    d = data_dir(SMALL)
    vectors = learned.mf_embedding(spark, d, seed=4).toPandas().set_index("movie_id")["vector"]
    again = learned.mf_embedding(spark, d, seed=4).toPandas().set_index("movie_id")["vector"]
    assert set(vectors.index) == set(sides[0]["movie_id"]) and vectors.index.is_unique
    points = np.stack(vectors.to_numpy())
    assert points.shape[1] == 10 and np.isfinite(points).all()
    assert np.allclose(points, np.stack(again[vectors.index].to_numpy()))

    rows = learned.kmeans_clusters(spark, d, k=4, seed=4).collect()
    centers = {c: np.full(10, np.nan) for c in range(4)}
    for r in rows:
        if r["movie_id"] is None:
            centers[r["cluster"]][r["dim"]] = r["value"]
    found = {r["movie_id"]: r for r in rows if r["movie_id"] is not None}
    assert set(found) == set(vectors.index) and len(rows) == len(found) + 4 * 10
    for movie, point in zip(vectors.index, points):
        distances = {c: np.linalg.norm(point - center) for c, center in centers.items()}
        assert found[movie]["distance"] == pytest.approx(min(distances.values()), abs=1e-6)
        assert distances[found[movie]["cluster"]] == pytest.approx(min(distances.values()), abs=1e-6)


def test_sparse_centers_are_the_means_of_their_movies(spark, sides):
    rows = learned.kmeans_clusters(spark, data_dir(SMALL), k=3, vectors="sparse").toPandas()
    movies = rows[rows["movie_id"].notna()].set_index("movie_id")["cluster"]
    entries = learned.sparse_rows(spark.createDataFrame(sides[0])).toPandas()
    entries["cluster"] = entries["movie_id"].map(movies)
    want = entries.groupby(["cluster", "user_idx"])["rating"].sum() / movies.value_counts().rename_axis("cluster")
    got = rows[rows["movie_id"].isna()].set_index(["cluster", "dim"])["value"]
    assert got.index.is_unique and len(got) == len(want)
    assert np.allclose(got.sort_index(), want.sort_index())


def test_cluster_models_have_their_own_means_and_ranks(spark, sides):
    d = data_dir(SMALL)
    clusters = genre_clusters(read_genre_rows(spark, d))
    ranks = {r["cluster"]: r["rank"] for r in clusters.groupBy("cluster").agg(
        genre_rank(F.countDistinct("movie_id")).alias("rank")).collect()}
    rated = sides[0].merge(clusters.toPandas(), on="movie_id")
    got = learned.cluster_models_fit(spark, d, epochs=2).toPandas()
    means = got[got["side"] == "global"].set_index("cluster")["bias"]
    assert np.allclose(means.sort_index(), rated.groupby("cluster")["rating"].mean().sort_index())
    for side, key in (("user", "user_id"), ("movie", "movie_id")):
        rows = got[got["side"] == side]
        assert set(zip(rows["cluster"], rows["id"])) == set(zip(rated["cluster"], rated[key]))
        assert all(len(f) == ranks[c] for c, f in zip(rows["cluster"], rows["factors"]))


def test_genre_models_are_scored_on_the_whole_holdout(spark, sides):
    d = data_dir(SMALL)
    train, test = sides
    got = {r["model"]: r for r in learned.genre_memf(spark, d, epochs=2).collect()}
    assert set(got) == {"uniform", "rarity", "cooccurrence", "cluster_means"}
    assert {r["n"] for r in got.values()} == {len(test)}
    clusters = genre_clusters(read_genre_rows(spark, d)).toPandas()
    means = train.merge(clusters, on="movie_id").groupby("cluster")["rating"].mean()
    by_movie = clusters.assign(m=clusters["cluster"].map(means)).groupby("movie_id")["m"].mean()
    predicted = test["movie_id"].map(by_movie).fillna(train["rating"].mean())
    assert got["cluster_means"]["rmse"] == pytest.approx(_rmse(predicted - test["rating"]))
    for r in got.values():
        assert r["rmse"] ** 2 == pytest.approx(r["bias"] ** 2 + r["sd"] ** 2, rel=1e-2)
