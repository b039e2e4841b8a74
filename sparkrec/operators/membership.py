"""Cluster membership of movies: genre weights, soft k-means weights and training clusters.

Membership is a long table ``(movie_id, cluster, weight[, is_main])`` whose
weights sum to 1 per movie.  A movie has at most as many rows as there are
clusters (a genre vocabulary, or k centroids), so per-movie windows here are
bounded by that small number and never by the data size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.expressions import round9
from sparkrec.operators.ranking import top_k


def uniform_membership(clusters: DataFrame) -> DataFrame:
    """Weight 1 / (number of distinct clusters of the movie) for each of them."""
    c = clusters.select("movie_id", "cluster").distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy("movie_id"))
    return c.select("movie_id", "cluster", (F.lit(1.0) / n).alias("weight"))


def rarity_membership(clusters: DataFrame) -> DataFrame:
    """Weights exp(-size_g / max_size), normalized over the movie's genres.

    size_g is the genre's distinct movie count.  The size table has one row
    per genre; adaptive execution broadcasts it when its measured size is
    small and keeps a shuffle join otherwise.
    """
    c = clusters.select("movie_id", "cluster").distinct()
    sizes = c.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("_max", F.max("_size").over(Window.partitionBy()))
    raw = F.exp(-F.col("_size").cast("double") / F.col("_max").cast("double"))
    scored = c.join(sizes, "cluster").withColumn("_s", raw)
    total = F.sum("_s").over(Window.partitionBy("movie_id"))
    return scored.select("movie_id", "cluster", (F.col("_s") / total).alias("weight"))


def soft_membership(vectors: DataFrame, centroids: list[list[float]], k_prime: int = 3,
                    penalty: float = 1.0) -> DataFrame:
    """Soft membership from Euclidean distances to fixed centroids.

    ``vectors`` holds (movie_id, vector).  With d_c the distance to centroid c
    and m the largest of them, s_c = exp(-penalty d_c / m) (1 for every c when
    m < 1e-8).  The min(k', k) largest s_c are kept (ties to the smaller c) and
    divided by their sum; ``is_main`` marks the largest.  The centroids are a
    short list of constants, so everything is one projection over the
    vectors: no shuffle.
    """
    k = len(centroids)
    keep = min(int(k_prime), k)
    cents = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centroids])
    dists = F.transform(
        cents,
        lambda cv: F.sqrt(F.aggregate(F.zip_with(F.col("vector"), cv, lambda a, b: (a - b) * (a - b)),
                                      F.lit(0.0), lambda acc, v: acc + v)))
    scored = (vectors.select("movie_id", dists.alias("_d"))
                     .withColumn("_m", F.array_max("_d"))
                     .withColumn("_s", F.transform(
                         "_d", lambda d, c: F.struct(
                             F.when(F.col("_m") < 1e-8, F.lit(1.0))
                              .otherwise(F.exp(-F.lit(float(penalty)) * d / F.col("_m"))).alias("s"),
                             c.cast("int").alias("c")))))
    # Largest s first, ties to the smaller cluster number.
    ordered = F.array_sort("_s", lambda x, y: F.when(x.s > y.s, F.lit(-1)).when(x.s < y.s, F.lit(1))
                           .otherwise(F.when(x.c < y.c, F.lit(-1)).when(x.c > y.c, F.lit(1))
                                      .otherwise(F.lit(0))))
    kept = scored.select("movie_id", F.slice(ordered, 1, keep).alias("_k"))
    total = F.aggregate(F.col("_k"), F.lit(0.0), lambda acc, x: acc + x.s)
    rows = kept.select("movie_id", total.alias("_t"), F.posexplode("_k").alias("_pos", "_e"))
    return rows.select("movie_id", F.col("_e.c").alias("cluster"),
                       (F.col("_e.s") / F.col("_t")).alias("weight"),
                       (F.col("_pos") == 0).alias("is_main"))


def audience_membership(ratings: DataFrame, clusters: DataFrame, k_prime: int = 3,
                        penalty: float = 1.0) -> DataFrame:
    """Weights of every rated movie in the genre clusters whose audience is most like its own.

    A movie is the vector of its users' ratings and a cluster the mean vector of its rated movies.
    With d the cosine distance to a cluster and m the movie's largest one, s = exp(-penalty d / m)
    (1 if m < 1e-8); the k' largest s are kept (rounded to 9 decimals; ties to the first name) and
    divided by their sum.  ``labelled`` tells whether ``clusters`` has the movie in that cluster.

    A mean and a sum point the same way, so a cluster is kept as each user's sum of ratings in it:
    at most one row per user and genre.
    """
    labels = clusters.select("movie_id", "cluster").distinct()
    tastes = (ratings.join(labels, "movie_id").groupBy("user_id", "cluster")
              .agg(F.sum("rating").alias("_taste")))
    centers = tastes.groupBy("cluster").agg(F.sqrt(F.sum(F.col("_taste") * F.col("_taste"))).alias("_nc"))
    shared = (ratings.join(tastes, "user_id").groupBy("movie_id", "cluster")
              .agg(F.sum(F.col("rating") * F.col("_taste")).alias("_dot")))
    movies = ratings.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("_nm"))
    # One row per movie and genre, so a movie without a common rater has a distance as well.
    apart = (movies.crossJoin(centers).join(shared, ["movie_id", "cluster"], "left")
             .withColumn("_d", 1 - F.coalesce("_dot", F.lit(0.0)) / (F.col("_nm") * F.col("_nc"))))
    most = F.max("_d").over(Window.partitionBy("movie_id"))
    scored = apart.select("movie_id", "cluster", F.when(most < 1e-8, F.lit(1.0))
                          .otherwise(F.exp(-F.lit(float(penalty)) * F.col("_d") / most)).alias("_s"))
    kept = top_k(scored, ["movie_id"], [round9("_s").desc(), F.col("cluster").asc()], k_prime)
    total = F.sum("_s").over(Window.partitionBy("movie_id"))
    return (kept.withColumn("weight", F.col("_s") / total)
            .join(labels.withColumn("labelled", F.lit(True)), ["movie_id", "cluster"], "left")
            .select("movie_id", "cluster", "weight", (F.col("rank") == 1).alias("is_main"),
                    F.coalesce("labelled", F.lit(False)).alias("labelled")))


def training_clusters(membership: DataFrame, fit_all: bool = False) -> DataFrame:
    """Where each movie trains: every kept cluster if ``fit_all``, else its main one."""
    m = membership if fit_all else membership.filter(F.col("is_main"))
    return m.select("movie_id", "cluster")


def genre_rank(n: Column) -> Column:
    """floor(2 * cube root of n), exact at perfect cubes."""
    return F.floor(F.lit(2.0) * F.cbrt(n.cast("double")) + F.lit(1e-9)).cast("int")


def kmeans_rank(n: Column) -> Column:
    """max(1, floor(e^-5 * n^0.75))."""
    return F.greatest(F.lit(1), F.floor(F.lit(math.exp(-5)) * F.pow(n.cast("double"), 0.75))
                      .cast("int"))


def cluster_ranks(clusters: DataFrame, ratings: DataFrame, epochs: int = 15) -> DataFrame:
    """Per cluster: n_movies, n_rated, genre_rank, kmeans_rank and kmeans_epochs."""
    c = clusters.select("cluster", "movie_id").distinct()
    rated = ratings.select("movie_id").distinct().withColumn("_rated", F.lit(1))
    sizes = (c.join(rated, "movie_id", "left").groupBy("cluster")
              .agg(F.count(F.lit(1)).alias("n_movies"), F.count("_rated").alias("n_rated")))
    return sizes.select("cluster", "n_movies", "n_rated",
                        genre_rank(F.col("n_movies")).alias("genre_rank"),
                        kmeans_rank(F.col("n_rated")).alias("kmeans_rank"),
                        F.lit(int(epochs)).alias("kmeans_epochs"))
