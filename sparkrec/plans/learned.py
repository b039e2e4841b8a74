"""Jobs that learn factor models, embed and cluster movies, and run the multi-entity models.

Factorizations run on MLlib's ALS (``sparkrec.operators.mf``).  The
multi-entity models cluster movies, fit one factorization per cluster in one
ALS run per distinct rank, and blend the cluster predictions by membership.
The end-to-end jobs return small metric tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.expressions import clip
from sparkrec.operators import clustering as cl
from sparkrec.operators import factors as fx
from sparkrec.operators import membership as mb
from sparkrec.operators import metrics as mt
from sparkrec.operators import mf, svd
from sparkrec.operators.baseline import fit_baseline
from sparkrec.operators.catalog import genre_clusters
from sparkrec.operators.encoding import encode_ids
from sparkrec.operators.ratings import train_test
from sparkrec.plans.common import holdout
from sparkrec.session import materialize
from sparkrec.sources.tables import read_genre_rows

COLS = ["user_id", "movie_id", "rating"]
CLIP = (0.0, 5.0)


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test sides of the latest-rating holdout (written once to the shared folder)."""
    train, test = train_test(holdout(spark, data_dir))
    return train.select(*COLS), test.select(*COLS)


def mf_fit(spark: SparkSession, data_dir: str, rank: int = 50, epochs: int = 20,
           reg: float = 0.02, seed: int = 0) -> DataFrame:
    """Biased factorization of the holdout's train side, as model rows."""
    train, _ = _sides(spark, data_dir)
    tc = fx.single_cluster(train)
    model = mf.fit_factor_model(tc, rank, epochs, reg, seed)
    err = mf.training_rmse(model, tc).first()
    print(f"mf_fit: training rmse {err['rmse']:.6f} over {err['n']} ratings")
    return mf.model_rows(model)


def movie_embedding(train: DataFrame, rank: int = 10, epochs: int = 15, reg: float = 0.02,
                    seed: int = 0) -> DataFrame:
    """Movie factor vectors of a rank-``rank`` factorization: movie_id, vector."""
    model = mf.fit_factor_model(fx.single_cluster(train), rank, epochs, reg, seed)
    return model.movies.select("movie_id", F.col("q").alias("vector"))


def mf_embedding(spark: SparkSession, data_dir: str, rank: int = 10, epochs: int = 15,
                 seed: int = 0) -> DataFrame:
    train, _ = _sides(spark, data_dir)
    return movie_embedding(train, rank, epochs, seed=seed)


def svd_embedding(spark: SparkSession, data_dir: str, rank: int = 20) -> DataFrame:
    """Movie vectors U S of a rank-``rank`` truncated SVD of the zero-filled train matrix."""
    train, _ = _sides(spark, data_dir)
    return svd.truncated_svd(train, rank)


def svd_embedding_exact(spark: SparkSession, data_dir: str, rank: int = 20) -> DataFrame:
    """The same vectors as one row per component and movie, with the singular values."""
    entries = svd_embedding(spark, data_dir, rank).select(
        "movie_id", F.posexplode("vector").alias("_at", "value"))
    entries = materialize(entries, "svd_entries")
    sizes = entries.groupBy("_at").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("singular_value"))
    return entries.join(sizes, "_at").select((F.col("_at") + 1).alias("component"), "movie_id",
                                             "singular_value", "value")


def sparse_rows(train: DataFrame) -> DataFrame:
    """The movie-by-user rating matrix as (movie_id, user_idx, rating) entries."""
    return encode_ids(train).select("movie_id", "user_idx", "rating")


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 8, vectors: str = "mf",
                    seed: int = 0) -> DataFrame:
    """Movies in k-means clusters: each movie's main cluster and distance, and the centroids.

    ``vectors`` says what is clustered: "mf" or "svd" embeddings, or "sparse" rating rows.  Rows
    without movie_id are the centroids, one row for each dimension (a dense user index for sparse
    rows) with its value, since a sparse centroid can have an entry for every user.
    """
    if vectors not in ("mf", "svd", "sparse"):
        raise ValueError(f"unknown vectors: {vectors}")
    train, _ = _sides(spark, data_dir)
    if vectors == "sparse":
        assign, cents = cl.kmeans_sparse(sparse_rows(train), k, seed)
        entries = cents.select("cluster", F.col("user_idx").cast("long").alias("dim"),
                               F.col("value").cast("double").alias("value"))
    else:
        emb = movie_embedding(train, seed=seed) if vectors == "mf" else svd.truncated_svd(train)
        assign, cents = cl.kmeans_dense(emb, k, seed)
        entries = spark.createDataFrame(
            [(c, i, v) for c, row in enumerate(cents) for i, v in enumerate(row)],
            "cluster int, dim long, value double")
    movies = assign.select("cluster", "movie_id", "distance", F.lit(None).cast("long").alias("dim"),
                           F.lit(None).cast("double").alias("value"))
    return movies.unionByName(entries.select(
        F.col("cluster").cast("int"), F.lit(None).cast("long").alias("movie_id"),
        F.lit(None).cast("double").alias("distance"), "dim", "value"))


def cooccurrence_clusters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    return cl.cooccurrence_clusters(genre_clusters(read_genre_rows(spark, data_dir)), seed)


def _score(name: str, preds: DataFrame, clip: bool = True) -> DataFrame:
    out = mt.error_decomposition(preds, CLIP if clip else None)
    return out.select(F.lit(name).alias("model"), "n", "rmse", "bias", "sd")


def _genre_model(train: DataFrame, test: DataFrame, clusters: DataFrame, weights: DataFrame,
                 epochs: int, reg: float, seed: int) -> DataFrame:
    tc = train.join(weights.select("movie_id", "cluster").distinct(), "movie_id").select("cluster", *COLS)
    ranks = (clusters.groupBy("cluster").agg(F.countDistinct("movie_id").alias("_n"))
                     .select("cluster", mb.genre_rank(F.col("_n")).alias("rank")))
    model = mf.fit_factor_model(tc, ranks, epochs, reg, seed)
    return fx.blend(test, weights, model, train)


def cluster_models_fit(spark: SparkSession, data_dir: str, epochs: int = 20, reg: float = 0.02,
                       seed: int = 0) -> DataFrame:
    """One factorization per genre cluster, ranks by the genre rule, as model rows per cluster."""
    train, _ = _sides(spark, data_dir)
    clusters = genre_clusters(read_genre_rows(spark, data_dir))
    tc = train.join(clusters, "movie_id").select("cluster", *COLS)
    ranks = (clusters.groupBy("cluster").agg(F.countDistinct("movie_id").alias("_n"))
                     .select("cluster", mb.genre_rank(F.col("_n")).alias("rank")))
    return mf.model_rows(mf.fit_factor_model(tc, ranks, epochs, reg, seed), with_cluster=True)


def genre_memf(spark: SparkSession, data_dir: str, epochs: int = 20, reg: float = 0.02,
               seed: int = 0) -> DataFrame:
    """Genre multi-entity model, uniform, rarity and co-occurrence forms plus cluster means only.

    The last form predicts the weighted mean of a movie's cluster means, without any bias.
    """
    train, test = _sides(spark, data_dir)
    clusters = genre_clusters(read_genre_rows(spark, data_dir))
    cooc = (cl.cooccurrence_clusters(clusters, seed)
              .withColumn("cluster", F.col("cluster").cast("string")))
    forms = [("uniform", clusters, mb.uniform_membership(clusters), epochs),
             ("rarity", clusters, mb.rarity_membership(clusters), epochs),
             ("cooccurrence", cooc.select("cluster", "movie_id"), cooc, epochs)]
    out = None
    for name, cs, weights, ep in forms:
        preds = _genre_model(train, test, cs, weights, ep, reg, seed)
        row = _score(name, preds)
        out = row if out is None else out.unionByName(row)
    return out.unionByName(_score("cluster_means", cluster_mean_predict(train, test, clusters)))


def cluster_mean_predict(train: DataFrame, test: DataFrame, clusters: DataFrame) -> DataFrame:
    """Predict the mean over a movie's clusters of their mean train rating; without a rated
    cluster, the mean of all train ratings."""
    means = (train.join(clusters, "movie_id").groupBy("cluster").agg(F.avg("rating").alias("_m")))
    by_movie = clusters.join(means, "cluster").groupBy("movie_id").agg(F.avg("_m").alias("_m"))
    mu = train.agg(F.avg("rating").alias("_mu"))
    return (test.join(by_movie, "movie_id", "left").crossJoin(F.broadcast(mu))
                .select(*COLS, F.coalesce("_m", "_mu").alias("prediction")))


# The k-means presets: name, k, k', fit_all, vectors.
KMEANS_PRESETS = [
    ("memf_1", 8, 1, False, "sparse"),
    ("memf_2", 12, 2, False, "sparse"),
    ("memf_3", 8, 3, True, "sparse"),
    ("memf_best", 8, 3, True, "mf"),
]


def kmeans_memf_predict(train: DataFrame, test: DataFrame, k: int, k_prime: int, fit_all: bool,
                        vectors: str, penalty: float = 1.0, epochs: int = 15, reg: float = 0.02,
                        seed: int = 0, embedding: DataFrame | None = None) -> DataFrame:
    """Cluster movies by k-means, fit one factorization per cluster, blend by soft membership."""
    dist = cluster_distances(train, k, vectors, seed, embedding)
    membership = cl.membership_from_distances(dist, k_prime, penalty)
    model = fit_memf(train, mb.training_clusters(membership, fit_all), epochs, reg, seed)
    return fx.blend(test, membership, model, train, main_bias=not fit_all)


def cluster_distances(train: DataFrame, k: int, vectors: str, seed: int = 0,
                      embedding: DataFrame | None = None) -> DataFrame:
    """Distance of each movie to each of k k-means centroids of its vectors."""
    if vectors == "sparse":
        rows = sparse_rows(train)
        _, cents = cl.kmeans_sparse(rows, k, seed)
        return cl.sparse_distances(rows, cents)
    emb = embedding if embedding is not None else movie_embedding(train, seed=seed)
    _, cents = cl.kmeans_dense(emb, k, seed)
    return cl.dense_distances(emb, cents)


def fit_memf(train: DataFrame, where: DataFrame, epochs: int, reg: float, seed: int) -> fx.FactorModel:
    """One factorization for each cluster of ``where``, ranks by the k-means rule."""
    tc = train.join(where, "movie_id").select("cluster", *COLS)
    ranks = (tc.groupBy("cluster").agg(F.countDistinct("movie_id").alias("_n"))
               .select("cluster", mb.kmeans_rank(F.col("_n")).alias("rank")))
    return mf.fit_factor_model(tc, ranks, epochs, reg, seed)


def kmeans_memf(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The four k-means presets, scored on the holdout (clipped)."""
    train, test = _sides(spark, data_dir)
    out = None
    for name, k, kp, fit_all, vectors in KMEANS_PRESETS:
        row = _score(name, kmeans_memf_predict(train, test, k, kp, fit_all, vectors, seed=seed))
        out = row if out is None else out.unionByName(row)
    return out


def memf_sweep(spark: SparkSession, data_dir: str, ks: Sequence[int] = (4, 8, 12),
               k_primes: Sequence[int] = (1, 3), penalties: Sequence[float] = (0.5, 1.0, 2.0),
               epochs: int = 15, reg: float = 0.02, seed: int = 0) -> DataFrame:
    """Holdout RMSE of the k-means model over (k, k', penalty), reusing one MF embedding.

    The clusters of every (k, k') are fitted together, as independent clusters of one model, and
    all points are scored in one plan.  The penalty only changes the weights of a movie's clusters.

    Tuning runs on a split of the training side, so the holdout's test side
    is never used to choose parameters.
    """
    train, _ = _sides(spark, data_dir)
    itrain, itest = train_test(materialize(fraction_split(train, seed), "sweep_split"))
    emb = materialize(movie_embedding(itrain, seed=seed), "sweep_embedding")
    dist = None
    for k in ks:
        d = cluster_distances(itrain, k, "mf", seed, emb).select(F.lit(int(k)).alias("k"), "movie_id", "cluster", "d")
        dist = d if dist is None else dist.unionByName(d)

    rest = F.explode(F.array(*[F.struct(F.lit(int(kp)).alias("k_prime"), F.lit(float(pen)).alias("penalty"))
                               for kp in k_primes for pen in penalties]))
    point = ["k", "k_prime", "penalty"]
    spread = dist.select("*", rest.alias("_p")).select("k", "_p.*", "movie_id", "cluster", "d")
    weights = cl.membership_from_distances(spread, F.col("k_prime"), F.col("penalty"), [*point, "movie_id"])
    weights = materialize(weights.withColumn("cluster", F.concat_ws("/", "k", "k_prime", "cluster")),
                          "sweep_weights")
    model = fit_memf(itrain, weights.select("movie_id", "cluster").distinct(), epochs, reg, seed)

    scored = model.score(itest.select("user_id", "movie_id").join(weights, "movie_id"))
    blended = scored.groupBy(*point, "user_id", "movie_id").agg(F.sum(F.col("weight") * F.col("_full")).alias("_blend"))
    base = fit_baseline(itrain).predict(itest, out="_base")
    error = clip(F.coalesce("_blend", "_base"), *CLIP) - F.col("rating")
    return (base.join(weights.select(*point).distinct()).join(blended, [*point, "user_id", "movie_id"], "left")
                .groupBy(*point).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse")))


def fraction_split(r: DataFrame, seed: int = 0, test_fraction: float = 0.2) -> DataFrame:
    """A per-user split of ratings for tuning (user stratum)."""
    from sparkrec.operators.split import stratified_split

    return stratified_split(r.select(*COLS), "user_id", test_fraction, seed)
