WITH fields AS (
    SELECT 'movies' AS table_name, movie_id AS row_id,
           movie_name, director, producer, music_director, lyricist
    FROM movies
    UNION ALL BY NAME
    SELECT 'cast_members' AS table_name, cast_id AS row_id, cast_name FROM cast_members
    UNION ALL BY NAME
    SELECT 'songs' AS table_name, song_id AS row_id, song_name FROM songs
    UNION ALL BY NAME
    SELECT 'commentaries' AS table_name, commentary_id AS row_id, commentary_type, language
    FROM commentaries
    UNION ALL BY NAME
    SELECT 'change_requests' AS table_name, seq AS row_id,
           movie_name, director, producer, music_director, lyricist,
           unnest(list_append(cast_names, '')) AS cast_names
    FROM change_requests WHERE request_type IN ('create_movie', 'patch_movie')
    UNION ALL BY NAME
    SELECT 'change_requests' AS table_name, seq AS row_id, song_name
    FROM change_requests WHERE request_type IN ('create_song', 'patch_song')
    UNION ALL BY NAME
    SELECT 'change_requests' AS table_name, seq AS row_id, commentary_type, language
    FROM change_requests WHERE request_type IN ('create_commentary', 'patch_commentary')
)
SELECT table_name, row_id, column_name, max(length(content))::INT AS actual_length,
       CASE WHEN column_name IN ('commentary_type', 'language') THEN 50 ELSE 255 END AS max_length
FROM (UNPIVOT fields ON COLUMNS(* EXCLUDE (table_name, row_id))
      INTO NAME column_name VALUE content)
GROUP BY table_name, row_id, column_name
HAVING actual_length > max_length
