SELECT (row_number() OVER (ORDER BY release_date NULLS LAST, movie_id))::INT AS position,
       movie_name, release_date, director
FROM movies
QUALIFY position <= 5
