WITH m AS (
    SELECT movie_id,
           if(greatest(length(movie_name), length(director), length(producer),
                       length(music_director), length(lyricist)) > 255, 'length', 'kept') AS outcome
    FROM movies
), a AS (
    SELECT cast_id,
           CASE WHEN length(cast_name) > 255 THEN 'length'
                WHEN cast_id > min(cast_id) OVER (PARTITION BY cast_name) THEN 'duplicate'
                ELSE 'kept' END AS outcome
    FROM cast_members
), s AS (
    SELECT song_id, movie_id,
           CASE WHEN length(song_name) > 255 THEN 'length'
                WHEN movie_id IS NULL THEN 'kept'
                WHEN m.outcome IS NULL THEN 'dangling'
                WHEN m.outcome <> 'kept' THEN 'cascade'
                WHEN song_id > min(song_id) OVER (PARTITION BY movie_id, song_name) THEN 'duplicate'
                ELSE 'kept' END AS outcome
    FROM songs LEFT JOIN m USING (movie_id)
)
SELECT 'movies' AS table_name, movie_id AS row_id, NULL::BIGINT AS cast_id, outcome FROM m
UNION ALL
SELECT 'cast_members', cast_id, NULL, outcome FROM a
UNION ALL
SELECT 'songs', song_id, NULL, outcome FROM s
UNION ALL
SELECT DISTINCT 'movie_cast', movie_id, cast_id,
       CASE WHEN m.outcome IS NULL OR a.outcome IS NULL THEN 'dangling'
            WHEN m.outcome <> 'kept' OR a.outcome <> 'kept' THEN 'cascade'
            ELSE 'kept' END
FROM movie_cast LEFT JOIN m USING (movie_id) LEFT JOIN a USING (cast_id)
UNION ALL
SELECT 'commentaries', commentary_id, NULL,
       CASE WHEN greatest(length(commentary_type), length(language)) > 50 THEN 'length'
            WHEN c.movie_id IS NOT NULL AND m.outcome IS NULL
              OR c.song_id IS NOT NULL AND s.outcome IS NULL THEN 'dangling'
            WHEN m.outcome <> 'kept' OR s.outcome <> 'kept' THEN 'cascade'
            WHEN c.movie_id IS NOT NULL AND c.song_id IS NOT NULL
             AND s.movie_id IS DISTINCT FROM c.movie_id THEN 'wrong_parent'
            ELSE 'kept' END
FROM commentaries c LEFT JOIN m ON m.movie_id = c.movie_id LEFT JOIN s ON s.song_id = c.song_id
