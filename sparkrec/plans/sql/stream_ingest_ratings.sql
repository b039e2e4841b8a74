-- The clean rating table the stream converges to: one latest valid rating per pair.
WITH {{R}}
SELECT user_id, movie_id, rating, rated_at FROM R
