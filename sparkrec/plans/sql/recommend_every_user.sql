-- Ten unseen movies for every user of the log: by the baseline, or by genres for users with one rating or none.
WITH {{R}},
mu AS (SELECT avg(rating) AS mu FROM R),
bu AS (SELECT user_id, avg(rating) - (SELECT mu FROM mu) AS b_u, count(*) AS n FROM R GROUP BY user_id),
names AS (SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM movies WHERE genres IS NOT NULL),
has AS (SELECT movie_id, list(DISTINCT lower(trim(g))) AS gs FROM names
        WHERE trim(g) NOT IN ('', '(no genres listed)') GROUP BY movie_id),
item AS (SELECT R.movie_id, avg(rating) - (SELECT mu FROM mu) AS b_i, count(*) AS n_i,
                coalesce(any_value(has.gs), []) AS gs
         FROM R LEFT JOIN has ON has.movie_id = R.movie_id GROUP BY R.movie_id),
want AS (SELECT user_id, list_distinct(flatten(list(item.gs))) AS gs FROM R JOIN item USING (movie_id) GROUP BY user_id),
who AS (SELECT u.user_id, coalesce(bu.n, 0) >= 2 AS rated, bu.b_u, coalesce(want.gs, []) AS gs
        FROM (SELECT DISTINCT user_id FROM ratings) u LEFT JOIN bu ON bu.user_id = u.user_id
             LEFT JOIN want ON want.user_id = u.user_id),
cand AS (
  SELECT who.user_id, who.rated, item.movie_id, item.n_i,
         CASE WHEN who.rated THEN (SELECT mu FROM mu) + who.b_u + item.b_i
              WHEN len(who.gs) + len(item.gs) = 0 THEN 0.0
              ELSE CAST(len(list_intersect(who.gs, item.gs)) AS DOUBLE)
                   / len(list_distinct(list_concat(who.gs, item.gs))) END AS score
  FROM who CROSS JOIN item
  WHERE NOT EXISTS (SELECT 1 FROM R WHERE R.user_id = who.user_id AND R.movie_id = item.movie_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC,
                               CASE WHEN rated THEN 0 ELSE n_i END DESC, movie_id) AS rank FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score,
       CASE WHEN rated THEN 'model' ELSE 'content' END AS strategy
FROM ranked WHERE rank <= 10
