WITH kept AS (
    SELECT user_id, movie_id, rating > 2.5 AS liked FROM ratings WHERE rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
), listed AS (
    SELECT user_id, liked, row_number() OVER list AS place, count(*) FILTER (liked) OVER list AS hits
    FROM (SELECT *, count(*) OVER (PARTITION BY movie_id) AS popularity FROM kept)
    WINDOW list AS (PARTITION BY user_id ORDER BY popularity DESC, movie_id)
), users AS (
    SELECT user_id, count(*) AS n_relevant, count(*) FILTER (place <= 5) / 5 AS precision_at_5,
           sum(if(place <= 15, hits / place, 0)) / count(*) AS average_precision
    FROM listed WHERE liked GROUP BY user_id
)
SELECT *, avg(precision_at_5) OVER () AS mean_precision_at_5,
       avg(average_precision) OVER () AS mean_average_precision
FROM users
