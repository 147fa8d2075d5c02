WITH links AS (
    SELECT * FROM movie_cast JOIN movies USING (movie_id) JOIN cast_members USING (cast_id)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS cast_size FROM links
)
SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, count(*)::INT AS shared_actors,
       count(*) / (a.cast_size + b.cast_size - count(*)) AS similarity,
       a.movie_name = b.movie_name AS same_title
FROM sized a JOIN sized b ON a.cast_id = b.cast_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.cast_size, b.cast_size, same_title
HAVING count(*) >= 3 AND 5 * count(*) >= 3 * (a.cast_size + b.cast_size - count(*))
