"""End-to-end evaluation reports: each returns a ``model, metric, value`` table.

* ``evaluate_kmeans_memf`` samples the log, splits it, embeds and clusters
  movies, fits one factorization per cluster and compares the blend with the
  baseline and a single factorization by RMSE, NDCG@10 and coverage.
* ``genre_memf_report`` fits the genre model, scores it, recommends to all
  busy users and measures the diversity of those recommendations against the
  baseline's.
* ``compare_small_models`` reduces the log to a development set, tunes the
  factorization and the neighbourhood size on the training side, and
  tabulates RMSE, Kendall's tau and coverage for the baseline, MF and kNN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.operators import factors as fx
from sparkrec.operators import membership as mb
from sparkrec.operators import metrics as mt
from sparkrec.operators import mf
from sparkrec.operators import neighbors as nb
from sparkrec.operators import split as sp
from sparkrec.operators import tuning as tn
from sparkrec.operators.baseline import fit_baseline
from sparkrec.operators.catalog import genre_clusters
from sparkrec.operators.ratings import train_test
from sparkrec.operators.sampling import sampled_dataset, small_dataset
from sparkrec.plans.common import valid, valid_table
from sparkrec.plans.learned import kmeans_memf_predict
from sparkrec.session import checkpoint_dir, materialize
from sparkrec.sources.tables import read_genre_rows

COLS = ["user_id", "movie_id", "rating"]
CLIP = (0.0, 5.0)
# A sample of a large catalog has few ratings for each movie; this share of held-out ones may return to train.
MOST_RETURNED = 0.5


def _rows(model: str, metrics: DataFrame, names: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                      for n in names])
    return metrics.select(F.lit(model).alias("model"), F.explode(cells).alias("_c")).select(
        "model", "_c.metric", "_c.value")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ranking_metrics(name: str, split_df: DataFrame, preds: DataFrame) -> DataFrame:
    # Three metrics read the predictions: they are computed once and written.
    preds = materialize(preds, f"predictions_{name}")
    err = mt.rmse(preds, CLIP).select("rmse")
    nd = mt.ndcg(split_df, preds).select("ndcg")
    cov = mt.catalog_coverage(preds, split_df).select("coverage")
    return _union([_rows(name, err, ["rmse"]), _rows(name, nd, ["ndcg"]), _rows(name, cov, ["coverage"])])


def evaluate_kmeans_memf(spark: SparkSession, data_dir: str, n_rows: int = 1100000,
                         seed: int = 0) -> DataFrame:
    """Baseline, a single factorization and the best k-means model on the sampled split."""
    checkpoint_dir(spark)
    data = materialize(sampled_dataset(valid(spark, data_dir), 3, n_rows, seed), "sampled_ratings")
    split_df = materialize(sp.split_sampled(data, seed, most=MOST_RETURNED), "sampled_split")
    train, test = train_test(split_df)
    train, test = train.select(*COLS), test.select(*COLS)
    single = mf.fit_factor_model(fx.single_cluster(train), 15, 20, 0.02, seed)
    preds = {
        "baseline": fit_baseline(train).predict(test),
        "mf": single.predict(test),
        "memf_best": kmeans_memf_predict(train, test, 8, 3, True, "mf", seed=seed),
    }
    return _union([_ranking_metrics(n, split_df, p) for n, p in preds.items()])


def _recommended(preds: DataFrame) -> DataFrame:
    """The better half of each user's held-out movies, by prediction."""
    by_user = Window.partitionBy("user_id")
    best = by_user.orderBy(F.round("prediction", 9).desc(), "movie_id")
    return (preds.withColumns({"_n": F.count(F.lit(1)).over(by_user), "_at": F.row_number().over(best)})
                 .where("2 * _at <= _n + 1").select("user_id", "movie_id"))


def genre_memf_report(spark: SparkSession, data_dir: str, min_history: int = 20,
                      epochs: int = 20, seed: int = 0) -> DataFrame:
    """Genre model: split, fit, score, recommend and diversity relative to the baseline.

    Diversity covers every user with more than ``min_history`` train ratings and a held-out one.
    Each model recommends the better half of the user's own held-out movies, so the work grows
    with the ratings and not with users times movies.
    """
    checkpoint_dir(spark)
    split_df = materialize(sp.stratified_split(valid_table(spark, data_dir), "movie_id", 0.2, seed),
                           "genre_split")
    train, test = train_test(split_df)
    train, test = train.select(*COLS), test.select(*COLS)
    clusters = genre_clusters(read_genre_rows(spark, data_dir))
    weights = mb.uniform_membership(clusters)
    tc = train.join(clusters, "movie_id").select("cluster", *COLS)
    ranks = (clusters.groupBy("cluster").agg(F.countDistinct("movie_id").alias("_n"))
                     .select("cluster", mb.genre_rank(F.col("_n")).alias("rank")))
    model = mf.fit_factor_model(tc, ranks, epochs, 0.02, seed)
    preds = materialize(fx.blend(test, weights, model, train), "genre_predictions")
    base_preds = materialize(fit_baseline(train).predict(test), "baseline_predictions")

    users = materialize(
        train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_history)
             .join(test, "user_id", "left_semi").select("user_id"), "busy_users")
    recs, base_recs = (_recommended(p.join(users, "user_id", "left_semi")) for p in (preds, base_preds))
    consumed = train.join(users, "user_id", "left_semi")

    def chi(r: DataFrame) -> DataFrame:
        t = mt.serendipity(mt.contingency_tables(consumed, r, clusters, users))
        return t.agg(F.avg("chi2").alias("mean_chi2"))

    memf_chi, base_chi = (materialize(chi(r), "diversity") for r in (recs, base_recs))
    rel = memf_chi.crossJoin(base_chi.select(F.col("mean_chi2").alias("base"))) \
        .select(F.try_divide("mean_chi2", "base").alias("relative_diversity"))
    names = ["rmse", "bias", "sd"]
    return _union([
        _rows("genre_memf", mt.error_decomposition(preds, CLIP), names),
        _rows("baseline", mt.error_decomposition(base_preds, CLIP), names),
        _rows("genre_memf", memf_chi, ["mean_chi2"]),
        _rows("baseline", base_chi, ["mean_chi2"]),
        _rows("genre_memf", rel, ["relative_diversity"]),
    ])


def compare_small_models(spark: SparkSession, data_dir: str, seed: int = 0,
                         ranks: tuple[int, ...] = (5, 10), ks: tuple[int, ...] = (5, 10, 20, 40, 80)
                         ) -> DataFrame:
    """Reduce, split, tune MF rank and kNN size on train, then compare on the test side."""
    checkpoint_dir(spark)
    small = materialize(small_dataset(valid(spark, data_dir), seed=seed), "small_ratings")
    split_df = materialize(sp.split_small(small, seed), "small_split")
    train, test = train_test(split_df)
    train, test = train.select(*COLS), test.select(*COLS)

    points = [{"rank": r, "epochs": 20, "reg": 0.05} for r in ranks]
    tuned = tn.best_point(tn.cv_factor_rmse(train, points, 3, seed)).filter("best").first()
    inner = sp.stratified_split(train, "user_id", 0.15, seed + 1)
    itrain, itest = train_test(inner)
    sims_inner = nb.item_similarity(itrain.select(*COLS), "cosine")
    best_k = nb.knn_k_sweep(itrain.select(*COLS), itest.select(*COLS), sims_inner, ks).filter("best").first()["k"]

    model = mf.fit_factor_model(fx.single_cluster(train), tuned["rank"], tuned["epochs"], tuned["reg"], seed)
    neighbors = nb.nearest_neighbors(nb.item_similarity(train, "cosine"), int(best_k))
    preds = {
        "baseline": fit_baseline(train).predict(test),
        "mf": model.predict(test),
        "knn": nb.knn_predict(train, test, neighbors),
    }
    parts = []
    for name, p in preds.items():
        p = materialize(p, f"predictions_{name}")
        parts += [_rows(name, mt.rmse(p), ["rmse"]),
                  _rows(name, mt.kendall_tau(p), ["mean_tau_zero"]),
                  _rows(name, mt.catalog_coverage(p, split_df), ["coverage"])]
    return _union(parts)
