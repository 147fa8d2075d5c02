SELECT director AS name, count(*) AS movie_count,
       row_number() OVER (ORDER BY count(*) DESC, director) AS position
FROM movies
WHERE director IS NOT NULL
GROUP BY director
