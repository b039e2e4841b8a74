"""Evaluation metrics over tables of predictions.

Metrics take DataFrames of (user_id, movie_id, rating, prediction) rather than
models, so every model is scored the same way.  Each metric is a handful of
aggregates; only one small row reaches the driver when a caller collects it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.expressions import RATING_SCALE, clip, round9
from sparkrec.operators.profile import check_element
from sparkrec.operators.ranking import top_k


def _err(pred: str = "prediction", clip_to: tuple[float, float] | None = None) -> Column:
    p = clip(pred, *clip_to) if clip_to else F.col(pred)
    return p - F.col("rating")


def rmse(preds: DataFrame, clip_to: tuple[float, float] | None = None) -> DataFrame:
    """One row: n scored rows (null predictions skipped), mse and rmse."""
    scored = preds.filter(F.col("prediction").isNotNull()).withColumn("_e", _err(clip_to=clip_to))
    return (scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("_e") * F.col("_e")).alias("mse"))
                  .withColumn("rmse", F.sqrt("mse")).select("n", "mse", "rmse"))


def _decomposition_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
            F.avg("_e").alias("bias"),
            F.stddev_pop("_e").alias("sd")]


def error_decomposition(preds: DataFrame, clip_to: tuple[float, float] | None = (0.0, 5.0)
                        ) -> DataFrame:
    """One row: n, rmse, bias (mean of prediction - truth) and population sd of the error."""
    e = preds.filter(F.col("prediction").isNotNull()).withColumn("_e", _err(clip_to=clip_to))
    return e.agg(*_decomposition_aggs())


def with_train_counts(preds: DataFrame, train: DataFrame) -> DataFrame:
    """Add each test row's user and movie training counts (0 when unseen)."""
    u = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_user"))
    m = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_movie"))
    return (preds.join(u, "user_id", "left").join(m, "movie_id", "left")
                 .withColumn("n_user", F.coalesce("n_user", F.lit(0)).cast("long"))
                 .withColumn("n_movie", F.coalesce("n_movie", F.lit(0)).cast("long")))


# Published segments, as (name, count column, comparison, bound); bounds inclusive.
SEGMENTS = [
    ("users_ge_40", "n_user", ">=", 40),
    ("movies_ge_1000", "n_movie", ">=", 1000),
    ("movies_le_10", "n_movie", "<=", 10),
]


def _segment_condition(count_col: str, op: str, bound: int) -> Column:
    c = F.col(count_col)
    cond = c >= bound if op == ">=" else c <= bound
    if count_col == "n_movie":
        cond = cond & (c > 0)
    return cond


def segment_error(preds: DataFrame, train: DataFrame,
                  segments: Sequence[tuple[str, str, str, int]] = SEGMENTS,
                  clip_to: tuple[float, float] | None = (0.0, 5.0)) -> DataFrame:
    """n, rmse, bias and sd over test rows of each segment; metrics null when n is 0.

    Predictions are joined to training counts once; each segment is a
    conditional aggregate over the same rows.
    """
    e = with_train_counts(preds, train).withColumn("_e", _err(clip_to=clip_to))
    aggs = []
    for name, count_col, op, bound in segments:
        cond = _segment_condition(count_col, op, bound)
        v = F.when(cond, F.col("_e"))
        aggs += [F.count(v).alias(f"{name}__n"),
                 F.sqrt(F.avg(v * v)).alias(f"{name}__rmse"),
                 F.avg(v).alias(f"{name}__bias"),
                 F.stddev_pop(v).alias(f"{name}__sd")]
    wide = e.agg(*aggs)
    parts = [F.struct(F.lit(name).alias("segment"), F.col(f"{name}__n").alias("n"),
                      F.col(f"{name}__rmse").alias("rmse"), F.col(f"{name}__bias").alias("bias"),
                      F.col(f"{name}__sd").alias("sd"))
             for name, *_ in segments]
    return wide.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def exact_count_error(preds: DataFrame, train: DataFrame, element: str = "movie_id",
                      threshold: int = 10, clip_to: tuple[float, float] | None = (0.0, 5.0)
                      ) -> DataFrame:
    """n, rmse, bias, sd over test rows whose element has exactly ``threshold`` train rows."""
    check_element(element)
    col = "n_movie" if element == "movie_id" else "n_user"
    e = with_train_counts(preds, train).withColumn("_e", _err(clip_to=clip_to))
    v = F.when(F.col(col) == threshold, F.col("_e"))
    return e.agg(F.count(v).alias("n"), F.sqrt(F.avg(v * v)).alias("rmse"),
                 F.avg(v).alias("bias"), F.stddev_pop(v).alias("sd"))


def error_by_popularity(preds: DataFrame, train: DataFrame, element: str = "movie_id",
                        clip_to: tuple[float, float] | None = (0.0, 5.0)) -> DataFrame:
    """The error decomposition for every distinct training count of the element."""
    check_element(element)
    col = "n_movie" if element == "movie_id" else "n_user"
    e = with_train_counts(preds, train).withColumn("_e", _err(clip_to=clip_to))
    return e.groupBy(F.col(col).alias("n_ratings")).agg(*_decomposition_aggs())


def kendall_tau(preds: DataFrame) -> DataFrame:
    """Mean per-user Kendall tau-b between predictions and truth.

    Users with at least two test rows count.  tau-b is (concordant -
    discordant) / sqrt(pairs untied in prediction * pairs untied in truth);
    when a factor is 0 it is undefined, counting 0 in ``mean_tau_zero`` and
    skipped in ``mean_tau_skip``.

    No pairs are formed.  Truth values lie on the half-star scale, so for
    each row one running count per rating value, over the user's rows with
    a smaller prediction, gives how many of them the row beats or loses to
    in truth; ties are counted from the sizes of equal-value groups.  The
    work per user is a sort of its test rows.
    """
    rows = preds.select("user_id", "prediction", "rating")
    upto = (Window.partitionBy("user_id").orderBy("prediction")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same_p = Window.partitionBy("user_id", "prediction")
    same_t = Window.partitionBy("user_id", "rating")
    one = F.lit(1)
    cols = []
    for i, v in enumerate(RATING_SCALE):
        hit = F.when(F.col("rating") == v, one).otherwise(F.lit(0))
        cols.append((F.sum(hit).over(upto) - F.sum(hit).over(same_p)).alias(f"_l{i}"))
    counted = rows.select("user_id", "rating", *cols,
                          F.count(one).over(same_p).alias("_gp"),
                          F.count(one).over(same_t).alias("_gt"))
    below = None
    above = None
    for i, v in enumerate(RATING_SCALE):
        lo = F.when(F.col("rating") > v, F.col(f"_l{i}")).otherwise(F.lit(0))
        hi = F.when(F.col("rating") < v, F.col(f"_l{i}")).otherwise(F.lit(0))
        below = lo if below is None else below + lo
        above = hi if above is None else above + hi
    per_user = (counted.withColumn("_s", below - above)
                       .groupBy("user_id")
                       .agg(F.count(one).alias("_n"), F.sum("_s").alias("s"),
                            F.sum((F.col("_gp") - 1).cast("double") / 2).alias("_tp"),
                            F.sum((F.col("_gt") - 1).cast("double") / 2).alias("_tt"))
                       .filter(F.col("_n") >= 2))
    pairs = F.col("_n").cast("double") * (F.col("_n") - 1) / 2
    up, ut = pairs - F.col("_tp"), pairs - F.col("_tt")
    tau = F.when((up > 0) & (ut > 0), F.col("s") / F.sqrt(up * ut))
    t = per_user.withColumn("tau", tau)
    return t.agg(F.avg(F.coalesce("tau", F.lit(0.0))).alias("mean_tau_zero"),
                 F.avg("tau").alias("mean_tau_skip"),
                 F.count(F.lit(1)).alias("n_users"),
                 F.count("tau").alias("n_defined"))


def true_ranking(r: DataFrame, *others: str) -> DataFrame:
    """Each user's ratings ordered by rating descending, then movie_id descending; ``others`` are kept."""
    best = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("movie_id").desc())
    return r.select("user_id", "movie_id", "rating", *others, F.row_number().over(best).alias("true_rank"))


def user_dcg(split_df: DataFrame, preds: DataFrame, top: int = 10) -> DataFrame:
    """Each user's DCG in its mixed form, and the ideal one: user_id, _dcg, _ideal.

    ``split_df`` is R with ``split``; ``preds`` holds the test predictions.
    The mixed form uses the true rating on train rows and the prediction on
    test rows, discounted by the true rank; the ideal uses true ratings, so
    its best rows are those with the first true ranks.  A split that is kept by
    user stays where it is: only the predictions, one at most for each rating, travel to it.
    """
    rows = split_df.select("user_id", "movie_id", "rating", "split").join(
        preds.select("user_id", "movie_id", "prediction"), ["user_id", "movie_id"], "left")
    ranks = true_ranking(rows, "split", "prediction").withColumn(
        "_v", F.when(F.col("split") == "test", F.col("prediction")).otherwise(F.col("rating")))
    mixed = Window.partitionBy("user_id").orderBy(F.col("_v").desc(), F.col("movie_id").desc())

    def gain(value: str, place: str) -> Column:
        return F.sum(F.when(F.col(place) <= top, (F.pow(F.lit(2.0), F.col(value)) - 1) / F.log2(F.col("true_rank") + 1)))

    return ranks.withColumn("_at", F.row_number().over(mixed)).groupBy("user_id").agg(
        gain("_v", "_at").alias("_dcg"), gain("rating", "true_rank").alias("_ideal"))


def dcg(split_df: DataFrame, preds: DataFrame, top: int = 10) -> DataFrame:
    """One row: mean per-user DCG@top in the mixed form, and n_users."""
    return user_dcg(split_df, preds, top).agg(F.avg("_dcg").alias("dcg"), F.count(F.lit(1)).alias("n_users"))


def ndcg(split_df: DataFrame, preds: DataFrame, top: int = 10) -> DataFrame:
    """One row: mean DCG, mean ideal DCG and their ratio."""
    both = user_dcg(split_df, preds, top)
    return (both.agg(F.avg("_dcg").alias("dcg"), F.avg("_ideal").alias("ideal_dcg"))
                .withColumn("ndcg", F.try_divide(F.col("dcg"), F.col("ideal_dcg"))))


def ranking_ndcg(preds: DataFrame, top: int = 10) -> DataFrame:
    """One row: mean NDCG@top of each user's test rows in order of prediction, and n_users.

    Gains come from the true ratings.  Users with at least two test rows count.
    """
    user = Window.partitionBy("user_id")
    placed = preds.select(
        "user_id", "rating", F.count(F.lit(1)).over(user).alias("_n"),
        F.row_number().over(user.orderBy(round9("prediction").desc(), "movie_id")).alias("_at"),
        F.row_number().over(user.orderBy(F.col("rating").desc())).alias("_best")).where("_n >= 2")

    def dcg_at(place: str) -> Column:
        gain = (F.pow(F.lit(2.0), F.col("rating")) - 1) / F.log2(F.col(place) + 1)
        return F.sum(F.when(F.col(place) <= top, gain))

    per_user = placed.groupBy("user_id").agg((dcg_at("_at") / dcg_at("_best")).alias("_ndcg"))
    return per_user.agg(F.avg("_ndcg").alias("ndcg"), F.count(F.lit(1)).alias("n_users"))


def catalog_coverage(preds: DataFrame, all_ratings: DataFrame, top: int = 10) -> DataFrame:
    """Share of all movies that reach some user's top ``top`` among the user's test movies."""
    best = top_k(preds, ["user_id"], [round9("prediction").desc(), F.col("movie_id").asc()], top)
    hit = best.select("movie_id").distinct().withColumn("_hit", F.lit(1))
    movies = all_ratings.select("movie_id").distinct().join(hit, "movie_id", "left")
    return (movies.agg(F.count("_hit").alias("n_covered"), F.count(F.lit(1)).alias("n_movies"))
                  .withColumn("coverage", F.try_divide(F.col("n_covered").cast("double"),
                                                       F.col("n_movies").cast("double"))))


def contingency_tables(consumed: DataFrame, recommended: DataFrame, clusters: DataFrame,
                       users: DataFrame, epsilon: float = 0.001) -> DataFrame:
    """Per user and cluster: consumed and recommended movie counts, each plus epsilon.

    ``consumed`` and ``recommended`` hold (user_id, movie_id); ``clusters``
    holds (cluster, movie_id); a movie counts in each of its clusters.  The
    cluster list is a small vocabulary, so each user's row set is built by
    exploding it rather than by a join.
    """
    names = [r["cluster"] for r in clusters.select("cluster").distinct().collect()]
    grid = users.select("user_id").distinct().select(
        "user_id", F.explode(F.array(*[F.lit(n) for n in sorted(names)])).alias("cluster"))

    def counts(pairs: DataFrame, name: str) -> DataFrame:
        return (pairs.select("user_id", "movie_id").join(clusters.select("cluster", "movie_id"), "movie_id")
                     .groupBy("user_id", "cluster").agg(F.count(F.lit(1)).alias(name)))

    return (grid.join(counts(consumed, "_c"), ["user_id", "cluster"], "left")
                .join(counts(recommended, "_r"), ["user_id", "cluster"], "left")
                .select("user_id", "cluster",
                        (F.coalesce("_c", F.lit(0)) + epsilon).alias("consumed"),
                        (F.coalesce("_r", F.lit(0)) + epsilon).alias("recommended")))


def serendipity(tables: DataFrame) -> DataFrame:
    """Per user: chi-square of recommended against consumed counts over all clusters."""
    term = F.pow(F.col("recommended") - F.col("consumed"), 2) / F.col("consumed")
    return tables.groupBy("user_id").agg(F.sum(term).alias("chi2"))


def model_comparison(preds: dict[str, DataFrame], train: DataFrame,
                     segments: Sequence[tuple[str, str, str, int]] = SEGMENTS) -> DataFrame:
    """A model-by-metric table: rmse, mse, bias, sd and segment rmse, predictions unclipped.

    ``preds`` maps a model name to its test predictions.  They are unioned
    with a ``model`` column and scored by one grouped aggregate, then turned
    into ``model, metric, value`` rows.
    """
    tagged = None
    for name, p in preds.items():
        t = p.select("user_id", "movie_id", "rating", "prediction", F.lit(name).alias("model"))
        tagged = t if tagged is None else tagged.unionByName(t)
    e = with_train_counts(tagged, train).withColumn("_e", F.col("prediction") - F.col("rating"))
    aggs = [F.avg(F.col("_e") * F.col("_e")).alias("mse"), F.avg("_e").alias("bias"),
            F.stddev_pop("_e").alias("sd")]
    for name, count_col, op, bound in segments:
        v = F.when(_segment_condition(count_col, op, bound), F.col("_e"))
        aggs.append(F.sqrt(F.avg(v * v)).alias(name))
    wide = e.groupBy("model").agg(*aggs).withColumn("rmse", F.sqrt("mse"))
    names = ["rmse", "mse", "bias", "sd"] + [s[0] for s in segments]
    cells = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                      for n in names])
    return wide.select("model", F.explode(cells).alias("_c")).select("model", "_c.metric", "_c.value")
