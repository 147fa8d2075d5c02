SELECT DISTINCT seq, column_name, request_type,
       CASE WHEN column_name IN ('request_type', 'release_date', 'cast_names')
            THEN 'bad_value' ELSE 'missing' END AS rule
FROM (
    SELECT seq, request_type, unnest(CASE request_type
        WHEN 'create_movie' THEN ['movie_name', 'release_date', 'cast_names']
        WHEN 'create_song' THEN ['movie_id', 'song_name', 'song_order']
        WHEN 'create_commentary'
            THEN ['movie_id', 'commentary_type', 'language', 'commentary_text']
        WHEN 'patch_movie' THEN ['movie_id', 'release_date', 'cast_names']
        WHEN 'patch_song' THEN ['song_id']
        WHEN 'patch_commentary' THEN ['commentary_id']
        WHEN 'delete_movie' THEN ['movie_id']
        WHEN 'delete_song' THEN ['song_id']
        WHEN 'delete_commentary' THEN ['commentary_id']
        ELSE ['request_type'] END) AS column_name, * EXCLUDE (seq, request_type)
    FROM change_requests
)
WHERE CASE column_name
    WHEN 'request_type' THEN true
    WHEN 'movie_id' THEN movie_id IS NULL
    WHEN 'song_id' THEN song_id IS NULL
    WHEN 'commentary_id' THEN commentary_id IS NULL
    WHEN 'movie_name' THEN movie_name IS NULL
    WHEN 'song_name' THEN song_name IS NULL
    WHEN 'song_order' THEN song_order IS NULL
    WHEN 'commentary_type' THEN commentary_type IS NULL
    WHEN 'language' THEN language IS NULL
    WHEN 'commentary_text' THEN commentary_text IS NULL
    WHEN 'cast_names' THEN list_count(cast_names) < len(cast_names)
    WHEN 'release_date'
           THEN (release_date IS NOT NULL
                 AND (NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      OR release_date LIKE '0000%' OR try_cast(release_date AS DATE) IS NULL))
END
