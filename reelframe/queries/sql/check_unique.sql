WITH names AS (
    SELECT 'movie_name' AS rule, NULL::BIGINT AS movie_id, movie_name AS name, NULL::BIGINT AS seq
    FROM movies
    UNION ALL
    SELECT DISTINCT 'movie_name', NULL, movie_name, seq
    FROM change_requests WHERE request_type = 'create_movie'
    UNION ALL
    SELECT 'song_name', movie_id, song_name, NULL FROM songs WHERE movie_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'song_name', movie_id, song_name, seq
    FROM change_requests WHERE request_type = 'create_song' AND movie_id IS NOT NULL
)
SELECT rule, movie_id, name, count(*) - count(seq) AS stored_rows, count(seq) AS requested_rows
FROM names
WHERE name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
