"""Top-k recommendation of unseen movies.

Scoring every user against every movie is quadratic.  When a model's score
splits as ``c_u + m(class_u, i)`` -- a per-user constant plus a movie term
shared by a class of users -- every user of a class ranks movies the same
way.  A user's k best unseen movies are then the first k places of the class's
order that the user's history leaves free.  They are found from the places
alone, so only k candidates per user are joined to movies.  The bias baseline
has a single class (``c_u = mu + b_u``, ``m = b_i``); a factor model whose user
factors take few distinct values has one class per value.

Scores are compared after rounding to 9 decimals and ties go to the smaller
movie_id.  Movies with the same term stand in the order of their ids, for every
user.  Rounding can also make terms equal that lie within 2e-9 of each other, so
the first k free places of every other term within that band of a user's last
candidate are candidates too.  There are few such terms, however many movies
share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.expressions import NO_GENRES, round9, standin_dot
from sparkrec.operators.baseline import BaselineModel, fit_baseline
from sparkrec.operators.catalog import genre_names
from sparkrec.operators.ranking import rank_within, top_k
from sparkrec.session import materialize, parts_for

# Width of the rounding band, in units of 1e-9 of a movie term.
_BAND = 3


def top_k_unseen(user_terms: DataFrame, movie_terms: DataFrame, history: DataFrame,
                 k: int) -> DataFrame:
    """The k best movies per user, by ``c_u + m`` over the movies of the user's class.

    ``user_terms``: user_id, cls, c_u.
    ``movie_terms``: cls, movie_id, m (one row per candidate movie and class).
    ``history``: (user_id, movie_id) pairs that are excluded.
    Returns user_id, rank, movie_id, score.
    """
    ranked = rank_within(movie_terms.select("cls", "movie_id", "m"), ["cls"], -F.col("m"),
                         tiebreak=[F.col("movie_id").asc()], rank_col="_g")
    # The ranked movie list feeds four joins below; it is written once to the
    # shared folder so its ranking plan runs once.
    ranked = materialize(ranked.withColumn("_fb", F.round(F.round("m", 9) * 1e9).cast("long")), "ranked_movies")
    terms = ranked.groupBy("cls", "m", "_fb").agg(F.min("_g").alias("_from"), F.max("_g").alias("_to"))
    sizes = terms.groupBy("cls").agg(F.max("_to").alias("_M"))

    who = user_terms.select("user_id", "cls", "c_u").join(sizes, "cls")
    # A task keeps its share of the ranked list and lets the ratings pass, without sorting them.
    # Places are gathered in as many partitions as the ratings need.
    parts = parts_for(history.sparkSession, history.count())
    seen = (history.select("user_id", "movie_id").join(who.select("user_id", "cls"), "user_id")
                   .join(ranked.select("cls", "movie_id", "_g").hint("shuffle_hash"), ["cls", "movie_id"])
                   .select("user_id", F.col("_g").cast("int").alias("_g")).repartition(parts, "user_id")
                   .groupBy("user_id").agg(F.collect_list("_g").cast("array<long>").alias("_seen")))

    def free(first: Column, last: Column) -> Column:
        """The first k places from ``first`` to ``last`` that the user has not seen."""
        taken = F.size(F.filter("_seen", lambda g: (g >= first) & (g <= last)))
        places = F.sequence(first, F.least(last, first + taken + (k - 1)))
        return F.slice(F.array_except(places, "_seen"), 1, k)

    who = (who.join(seen, "user_id", "left")
              .withColumn("_seen", F.coalesce("_seen", F.array().cast("array<long>")))
              .withColumn("_free", free(F.lit(1).cast("long"), F.col("_M"))))
    # For each term: the places of the other terms just below it.
    below = terms.select("cls", F.col("m").alias("_m"), "_from", "_to",
                         F.explode(F.sequence(F.col("_fb"), F.col("_fb") + _BAND)).alias("_fb"))
    near = (terms.select("cls", "m", "_fb", F.col("_from").alias("_first"), F.col("_to").alias("_last"))
                 .join(below, ["cls", "_fb"]).where("_m < m").groupBy("cls", "_first", "_last")
                 .agg(F.collect_list(F.struct("_from", "_to")).alias("_near")))
    near = materialize(near.select("cls", "_near", F.explode(F.sequence("_first", "_last")).alias("_end")),
                       "near_terms")
    more = F.flatten(F.transform("_near", lambda t: free(t["_from"], t["_to"])))
    wide = (who.withColumn("_end", F.array_max("_free")).join(near, ["cls", "_end"], "left")
               .select("user_id", "cls", "c_u", F.explode(F.when(F.col("_near").isNull(), F.col("_free"))
                                                           .otherwise(F.array_union("_free", more))).alias("_g")))
    scored = (wide.join(ranked.select("cls", "_g", "movie_id", "m"), ["cls", "_g"])
                  .withColumn("score", F.col("c_u") + F.col("m")))
    best = top_k(scored, ["user_id"], [round9("score").desc(), F.col("movie_id").asc()], k)
    return best.select("user_id", "rank", "movie_id", "score")


def _who(model: BaselineModel, users: DataFrame | None, min_history: int) -> DataFrame:
    who = model.user_bias.filter(F.col("n_u") >= min_history)
    if users is not None:
        who = who.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return who


def baseline_top_k(history: DataFrame, k: int = 10, users: DataFrame | None = None,
                   min_history: int = 1, model: BaselineModel | None = None) -> DataFrame:
    """The k best movies of ``history`` each user has not rated there, by the baseline.

    ``history`` holds (user_id, movie_id, rating); the baseline is fitted on it
    unless ``model`` is given.  Candidates are every movie of ``history``.
    ``users`` (a user_id column) restricts who gets recommendations; users
    need at least ``min_history`` rows.
    """
    model = model or fit_baseline(history)
    movies = (history.select("movie_id").distinct()
                     .join(model.movie_bias.select("movie_id", "b_i"), "movie_id", "left")
                     .select(F.lit(0).alias("cls"), "movie_id",
                             F.coalesce("b_i", F.lit(0.0)).alias("m")))
    who = _who(model, users, min_history).select(
        "user_id", F.lit(0).alias("cls"), (F.lit(model.mu) + F.col("b_u")).alias("c_u"), "n_u")
    return top_k_unseen(who, movies, history, k)


# Stand-in factors repeat with the id modulo this number.
STANDIN_PERIOD = 17


def standin_top_k(history: DataFrame, k: int = 10, users: DataFrame | None = None,
                  min_history: int = 1, model: BaselineModel | None = None,
                  rank: int = 4) -> DataFrame:
    """Top k by the baseline plus the fixed stand-in factor product.

    The stand-in user factors depend only on ``user_id % 17``, so users fall
    into 17 classes that share one movie order.
    """
    model = model or fit_baseline(history)
    base = (history.select("movie_id").distinct()
                   .join(model.movie_bias.select("movie_id", "b_i"), "movie_id", "left"))
    movies = (base.select("movie_id", F.coalesce("b_i", F.lit(0.0)).alias("b_i"),
                          F.array([F.lit(c) for c in range(-(STANDIN_PERIOD - 1), STANDIN_PERIOD)])
                           .alias("_cls"))
                  .select("movie_id", "b_i", F.explode("_cls").alias("cls"))
                  .select("cls", "movie_id", (F.col("b_i") + standin_dot("cls", "movie_id", rank))
                          .alias("m")))
    who = _who(model, users, min_history).select(
        "user_id", (F.col("user_id") % STANDIN_PERIOD).alias("cls"),
        (F.lit(model.mu) + F.col("b_u")).alias("c_u"), "n_u")
    return top_k_unseen(who, movies, history, k)


def genre_top_k(users: DataFrame, history: DataFrame, movies: DataFrame, k: int = 10,
                max_history: int = 1) -> DataFrame:
    """The k unseen movies whose genres are most like those of a user's few rated movies.

    For ``users`` (user_id) with at most ``max_history`` rows of ``history``, none included.
    Score: genres that the movie shares with the user's, over the genres that either has; 0 if
    neither has any.  Order: score (rounded to 9 decimals), then more ratings, then movie_id.

    Users with the same genres share one order, and so do movies: genre sets are compared with
    genre sets, whose number follows the genre vocabulary and not the ratings.
    """
    need = k + max_history
    listed = F.array_sort(F.filter(genre_names("genres"), lambda g: g != NO_GENRES))
    items = (history.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
                    .join(movies.select("movie_id", listed.alias("_has")), "movie_id", "left")
                    .withColumn("_has", F.coalesce("_has", F.array().cast("array<string>"))))
    items = materialize(items, "rated_genres")
    seen = history.join(users, "user_id", "left_semi").select("user_id", "movie_id")
    profile = (users.join(seen.join(items, "movie_id"), "user_id", "left")
                    .groupBy("user_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_has")))).alias("_want")))
    profile = materialize(profile, "genre_profiles")

    popular = [F.col("_n").desc(), F.col("movie_id").asc()]
    best_of_set = top_k(items, ["_has"], popular, need, "_at")
    common = F.size(F.array_intersect("_want", "_has"))
    either = F.size(F.array_union("_want", "_has"))
    score = F.when(either == 0, F.lit(0.0)).otherwise(common.cast("double") / either)
    by_score = [round9("score").desc(), *popular]
    sets = (profile.select("_want").distinct().crossJoin(best_of_set.where("_at = 1"))
                   .withColumn("score", score))
    sets = top_k(sets, ["_want"], by_score, need, "_at").select("_want", "_has", "score")
    shortlist = top_k(sets.join(best_of_set.drop("_at"), "_has"), ["_want"], by_score, need, "_at")
    fresh = (profile.join(shortlist, "_want").join(seen, ["user_id", "movie_id"], "left_anti"))
    return top_k(fresh, ["user_id"], by_score, k).select("user_id", "rank", "movie_id", "score")
