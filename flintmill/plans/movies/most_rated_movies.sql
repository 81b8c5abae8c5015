SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS place, movie_id,
       count(*) AS times_rated
FROM ratings
GROUP BY movie_id
QUALIFY place <= 10
