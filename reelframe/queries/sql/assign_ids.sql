WITH sequences(request_type, table_name, highest) AS (
    SELECT 'create_movie', 'movies', max(movie_id) FROM movies
    UNION ALL SELECT 'create_song', 'songs', max(song_id) FROM songs
    UNION ALL SELECT 'create_commentary', 'commentaries', max(commentary_id) FROM commentaries
)
SELECT seq, table_name,
       coalesce(highest, 0) + row_number() OVER (PARTITION BY table_name ORDER BY seq) AS new_id
FROM (SELECT DISTINCT seq, request_type FROM change_requests) JOIN sequences USING (request_type)
