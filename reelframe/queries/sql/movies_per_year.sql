SELECT year(release_date)::INT AS release_year, count(*) AS num_movies
FROM movies
GROUP BY ALL
