SELECT request_id, s.song_id, s.song_name, song_order,
       (row_number() OVER (PARTITION BY request_id ORDER BY song_order NULLS LAST, s.song_id))::INT
           AS position
FROM lookup_requests JOIN movies m USING (movie_name) JOIN songs s ON s.movie_id = m.movie_id
WHERE route = 'songs_by_movie_name'
