WITH checked AS (
    SELECT DISTINCT *, coalesce(
                (release_date IS NOT NULL
                 AND (NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      OR release_date LIKE '0000%' OR try_cast(release_date AS DATE) IS NULL))
                OR list_count(cast_names) < len(cast_names)
                OR greatest(length(movie_name), length(director), length(producer),
                            length(music_director), length(lyricist),
                            list_max([length(n) FOR n IN cast_names])) > 255, false) AS bad_movie,
           length(song_name) > 255 AS bad_song,
           greatest(length(commentary_type), length(language)) > 50 AS bad_commentary
    FROM change_requests
)
SELECT date_trunc('hour', requested_at) AS hour_start, request_type, count(*) AS requests,
       count(*) FILTER (CASE request_type
           WHEN 'create_movie' THEN movie_name IS NULL OR bad_movie
           WHEN 'create_song'
               THEN movie_id IS NULL OR song_name IS NULL OR song_order IS NULL OR bad_song
           WHEN 'create_commentary'
               THEN movie_id IS NULL OR commentary_type IS NULL OR language IS NULL
                 OR commentary_text IS NULL OR bad_commentary
           WHEN 'patch_movie' THEN movie_id IS NULL OR bad_movie
           WHEN 'patch_song' THEN song_id IS NULL OR bad_song
           WHEN 'patch_commentary' THEN commentary_id IS NULL OR bad_commentary
           WHEN 'delete_movie' THEN movie_id IS NULL
           WHEN 'delete_song' THEN song_id IS NULL
           WHEN 'delete_commentary' THEN commentary_id IS NULL
           ELSE true END) AS invalid,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM checked
GROUP BY hour_start, request_type
