SELECT strftime(moment, '%a') AS weekday, hour(moment)::INT AS hour, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM (SELECT rating, try(make_timestamp(rated_at * 1000000)) AS moment FROM ratings)
WHERE moment IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
