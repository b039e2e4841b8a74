"""The best unseen movies where many movies have the same term, or terms that differ by less than a rounding."""

import random

from pyspark.sql import functions as F

from sparkrec.operators import recommend


def test_ties_give_few_candidates_and_the_right_movies(spark, monkeypatch):
    rng = random.Random(5)
    terms = [1.0, 1.0 - 4e-10, 1.0 - 2e-9, 0.5, 0.5 + 1e-16, -0.25]
    movies = [(i, rng.choice(terms)) for i in range(1, 301)]
    history = [(u, i) for u in range(20) for i in rng.sample(range(1, 301), rng.choice([0, 3, 40, 299]))]
    users = [(u, 0, 3.0 + u / 7) for u in range(20)]

    compared = []

    def counted(rows, *args):
        compared.append(rows.count())
        return top_k(rows, *args)

    top_k = recommend.top_k
    monkeypatch.setattr(recommend, "top_k", counted)
    got = recommend.top_k_unseen(
        spark.createDataFrame(users, "user_id long, cls int, c_u double").withColumn("n_u", F.lit(299).cast("long")),
        spark.createDataFrame(movies, "movie_id long, m double").withColumn("cls", F.lit(0)),
        spark.createDataFrame(history, "user_id long, movie_id long"), 5).collect()
    found = {(r["user_id"], r["rank"]): r["movie_id"] for r in got}
    seen = set(history)
    for u, _, c in users:
        best = sorted((-round(c + m, 9), i) for i, m in movies if (u, i) not in seen)[:5]
        assert [found.get((u, at + 1)) for at in range(len(best))] == [i for _, i in best]
    assert compared[0] <= 20 * 5 * 4
