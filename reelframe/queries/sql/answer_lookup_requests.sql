WITH checked AS (
    SELECT *, CASE
        WHEN route IN ('movie_songs', 'movie_commentaries') AND movie_id IS NOT NULL
            THEN movie_id IN (SELECT movie_id FROM movies)
        WHEN route = 'song_commentaries' AND song_id IS NOT NULL
            THEN song_id IN (SELECT song_id FROM songs)
        WHEN route = 'song_commentary_text' AND song_name IS NOT NULL
            THEN song_name IN (SELECT song_name FROM songs)
        WHEN route IN ('songs_by_movie_name', 'movie_commentary_text', 'complete_movie')
         AND movie_name IS NOT NULL
            THEN movie_name IN (SELECT movie_name FROM movies)
    END AS stored
    FROM lookup_requests
)
SELECT request_id, route,
       CASE WHEN stored THEN 'ok' WHEN NOT stored THEN 'not_found' ELSE 'invalid' END AS status,
       CASE WHEN stored IS NOT TRUE THEN 0 ELSE CASE route
           WHEN 'movie_songs' THEN (SELECT count(*) FROM songs s WHERE s.movie_id = r.movie_id)
           WHEN 'songs_by_movie_name' THEN (
               SELECT count(*) FROM songs JOIN movies m USING (movie_id)
               WHERE m.movie_name = r.movie_name)
           WHEN 'movie_commentaries' THEN (
               SELECT count(*) FROM commentaries c
               WHERE c.movie_id = r.movie_id
                 AND coalesce(r.commentary_type, '') IN ('', c.commentary_type)
                 AND coalesce(r.language, '') IN ('', c.language))
           WHEN 'song_commentaries' THEN (
               SELECT count(*) FROM commentaries c
               WHERE c.song_id = r.song_id
                 AND coalesce(r.commentary_type, '') IN ('', c.commentary_type)
                 AND coalesce(r.language, '') IN ('', c.language))
           WHEN 'movie_commentary_text' THEN (
               SELECT least(count(*), 1) FROM commentaries c JOIN movies m USING (movie_id)
               WHERE m.movie_name = r.movie_name AND c.song_id IS NULL
                 AND c.commentary_type = coalesce(r.commentary_type, 'long')
                 AND c.language = coalesce(r.language, 'Hindi'))
           WHEN 'song_commentary_text' THEN (
               SELECT least(count(*), 1) FROM commentaries c JOIN songs s USING (song_id)
               WHERE s.song_name = r.song_name
                 AND c.commentary_type = coalesce(r.commentary_type, 'long')
                 AND c.language = coalesce(r.language, 'Hindi'))
           ELSE 1
       END END AS result_rows
FROM checked r
