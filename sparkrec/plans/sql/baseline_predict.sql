-- Baseline predictions of the holdout's test ratings; an unseen side adds 0.
WITH {{R}}, {{H}}, {{BASE}}
SELECT user_id, movie_id, rating, prediction FROM P
