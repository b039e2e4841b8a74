"""SQL statements that state what some jobs return, for checking them in DuckDB.

Each ``sql/NAME.sql`` file is a standalone query over views named ``ratings``,
``movies`` and ``genre_rows``.  Only jobs whose result is fully determined by
their input have one.  The files share a few common table expressions, written
once below and pasted in where a file names them as ``{{R}}``, ``{{H}}``,
``{{H20}}`` or ``{{BASE}}``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# The valid ratings R: a movie and a half-star rating, one latest row per pair
# (a null time is the oldest; at equal times the higher rating wins).
VALID_RATINGS = """R AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT user_id, movie_id, rating, rated_at,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY rated_at DESC NULLS LAST, rating DESC) AS _rn
    FROM ratings
    WHERE movie_id IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
  WHERE _rn = 1)"""

# The latest-rating holdout H: a user with two or more ratings puts the latest
# one in test (null time oldest; ties to the larger movie_id).
LATEST_HOLDOUT = """H AS (
  SELECT user_id, movie_id, rating,
         CASE WHEN _n >= 2 AND _rn = 1 THEN 'test' ELSE 'train' END AS split
  FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS _n,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY rated_at DESC NULLS LAST, movie_id DESC) AS _rn
        FROM R))"""

# The fraction holdout H20: a user with n >= 2 ratings puts its latest
# max(1, min(n - 1, floor(0.2 n + 0.5))) ratings in test.
FRACTION_HOLDOUT = """H AS (
  SELECT user_id, movie_id, rating,
         CASE WHEN _n >= 2 AND _rn <= greatest(1, least(_n - 1, floor(0.2 * _n + 0.5)))
              THEN 'test' ELSE 'train' END AS split
  FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS _n,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY rated_at DESC NULLS LAST, movie_id DESC) AS _rn
        FROM R))"""

# The bias baseline fitted on the train side of H, and its test predictions P
# (an unseen side adds 0).
BASELINE = """tr AS (SELECT user_id, movie_id, rating FROM H WHERE split = 'train'),
te AS (SELECT user_id, movie_id, rating FROM H WHERE split = 'test'),
g AS (SELECT avg(rating) AS mu, count(*) AS n FROM tr),
bu AS (SELECT user_id, avg(rating) - (SELECT mu FROM g) AS b_u, count(*) AS n_u
       FROM tr GROUP BY user_id),
bi AS (SELECT movie_id, avg(rating) - (SELECT mu FROM g) AS b_i, count(*) AS n_i
       FROM tr GROUP BY movie_id),
P AS (SELECT te.user_id, te.movie_id, te.rating,
             (SELECT mu FROM g) + coalesce(bu.b_u, 0) + coalesce(bi.b_i, 0) AS prediction,
             bu.b_u, bi.b_i
      FROM te LEFT JOIN bu ON te.user_id = bu.user_id
              LEFT JOIN bi ON te.movie_id = bi.movie_id)"""

FRAGMENTS = {
    "{{R}}": VALID_RATINGS,
    "{{H}}": LATEST_HOLDOUT,
    "{{H20}}": FRACTION_HOLDOUT,
    "{{BASE}}": BASELINE,
}


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for token, body in FRAGMENTS.items():
        text = text.replace(token, body)
    return text


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
