WITH links AS (
    SELECT * FROM movie_cast JOIN movies USING (movie_id) JOIN cast_members USING (cast_id)
)
SELECT a.cast_id AS cast_id_a, b.cast_id AS cast_id_b,
       a.cast_name AS cast_name_a, b.cast_name AS cast_name_b, count(*) AS shared_movies,
       min(a.release_date) AS first_release, max(a.release_date) AS last_release
FROM links a JOIN links b ON a.movie_id = b.movie_id AND a.cast_id < b.cast_id
GROUP BY ALL
HAVING count(*) >= 2
