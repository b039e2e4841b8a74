"""Jobs that fit the baseline on a holdout and evaluate predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.operators import metrics as mt
from sparkrec.operators.baseline import fit_baseline
from sparkrec.operators.catalog import genre_clusters
from sparkrec.operators.ratings import train_test
from sparkrec.operators.recommend import baseline_top_k, standin_top_k
from sparkrec.plans.common import holdout, holdout20
from sparkrec.sources.tables import read_genre_rows

TEST_COLS = ["user_id", "movie_id", "rating"]


def _baseline_preds(split_df: DataFrame, cold_start: str = "fallback"):
    train, test = train_test(split_df)
    model = fit_baseline(train)
    return train, model.predict(test.select(*TEST_COLS), cold_start), model


def baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = train_test(holdout(spark, data_dir))
    return fit_baseline(train).as_table()


def baseline_predict(spark: SparkSession, data_dir: str, cold_start: str = "fallback") -> DataFrame:
    _, preds, _ = _baseline_preds(holdout(spark, data_dir), cold_start)
    return preds.select(*TEST_COLS, "prediction")


def rmse(spark: SparkSession, data_dir: str, cold_start: str = "fallback",
         clip: bool = False) -> DataFrame:
    _, preds, _ = _baseline_preds(holdout(spark, data_dir), cold_start)
    return mt.rmse(preds, clip_to=(0.0, 5.0) if clip else None)


def error_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    _, preds, _ = _baseline_preds(holdout(spark, data_dir))
    return mt.error_decomposition(preds).select("n", "rmse", "bias", "sd")


def segment_error(spark: SparkSession, data_dir: str) -> DataFrame:
    train, preds, _ = _baseline_preds(holdout(spark, data_dir))
    return mt.segment_error(preds, train)


def exact_count_error(spark: SparkSession, data_dir: str, element: str = "movie_id",
                      threshold: int = 10) -> DataFrame:
    train, preds, _ = _baseline_preds(holdout(spark, data_dir))
    return mt.exact_count_error(preds, train, element, threshold)


def error_by_popularity(spark: SparkSession, data_dir: str, element: str = "movie_id") -> DataFrame:
    train, preds, _ = _baseline_preds(holdout(spark, data_dir))
    return mt.error_by_popularity(preds, train, element)


def kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    _, preds, _ = _baseline_preds(holdout20(spark, data_dir))
    return mt.kendall_tau(preds)


def true_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.true_ranking(holdout20(spark, data_dir).drop("split"))


def dcg(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = holdout20(spark, data_dir)
    _, preds, _ = _baseline_preds(split_df)
    return mt.dcg(split_df, preds)


def ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = holdout20(spark, data_dir)
    _, preds, _ = _baseline_preds(split_df)
    return mt.ndcg(split_df, preds)


def catalog_coverage(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    split_df = holdout20(spark, data_dir)
    _, preds, _ = _baseline_preds(split_df)
    return mt.catalog_coverage(preds, split_df, top)


def _diversity_inputs(spark: SparkSession, data_dir: str, min_train: int = 20):
    train, _ = train_test(holdout20(spark, data_dir))
    train = train.select(*TEST_COLS)
    model = fit_baseline(train)
    users = model.user_bias.filter(F.col("n_u") > min_train).select("user_id")
    clusters = genre_clusters(read_genre_rows(spark, data_dir))
    return train, model, users, clusters


def contingency_tables(spark: SparkSession, data_dir: str, k: int = 20,
                       epsilon: float = 0.001) -> DataFrame:
    train, model, users, clusters = _diversity_inputs(spark, data_dir)
    recs = baseline_top_k(train, k=k, users=users, model=model)
    consumed = train.join(users, "user_id", "left_semi")
    return mt.contingency_tables(consumed, recs, clusters, users, epsilon)


def serendipity(spark: SparkSession, data_dir: str, k: int = 20, epsilon: float = 0.001) -> DataFrame:
    return mt.serendipity(contingency_tables(spark, data_dir, k, epsilon))


def diversity(spark: SparkSession, data_dir: str, k: int = 20, epsilon: float = 0.001) -> DataFrame:
    """Sum and mean per-user chi-square of the baseline and the stand-in factor model."""
    train, model, users, clusters = _diversity_inputs(spark, data_dir)
    consumed = train.join(users, "user_id", "left_semi")
    rows = []
    for name, recs in (("baseline", baseline_top_k(train, k=k, users=users, model=model)),
                       ("mf_fixed", standin_top_k(train, k=k, users=users, model=model))):
        chi = mt.serendipity(mt.contingency_tables(consumed, recs, clusters, users, epsilon))
        rows.append(chi.agg(F.sum("chi2").alias("sum_chi2"), F.avg("chi2").alias("mean_chi2"),
                            F.count(F.lit(1)).alias("n_users"))
                       .select(F.lit(name).alias("model"), "*"))
    both = rows[0].unionByName(rows[1])
    # Two rows: the baseline's mean reaches the other row through a window.
    base = F.max(F.when(F.col("model") == "baseline", F.col("mean_chi2"))).over(Window.partitionBy())
    return both.withColumn("relative", F.try_divide(F.col("mean_chi2"), base))
