SELECT 'movie_cast' AS table_name, movie_id AS row_id, cast_id,
       'movie_id' AS column_name, 'dangling' AS rule, movie_id AS bad_value
FROM movie_cast ANTI JOIN movies USING (movie_id)
UNION ALL
SELECT 'movie_cast', movie_id, cast_id, 'cast_id', 'dangling', cast_id
FROM movie_cast ANTI JOIN cast_members USING (cast_id)
UNION ALL
SELECT 'songs', song_id, NULL, 'movie_id', 'dangling', movie_id
FROM songs ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL
UNION ALL
SELECT 'commentaries', commentary_id, NULL, 'movie_id', 'dangling', movie_id
FROM commentaries ANTI JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL
UNION ALL
SELECT 'commentaries', commentary_id, NULL, 'song_id', 'dangling', song_id
FROM commentaries ANTI JOIN songs USING (song_id) WHERE song_id IS NOT NULL
UNION ALL
SELECT 'commentaries', commentary_id, NULL, 'song_id', 'wrong_parent', song_id
FROM commentaries c JOIN songs s USING (song_id)
WHERE c.movie_id IS NOT NULL AND s.movie_id IS DISTINCT FROM c.movie_id
