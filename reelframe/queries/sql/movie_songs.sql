SELECT request_id, s.song_id, movie_id, s.song_name, song_order,
       (row_number() OVER (PARTITION BY request_id ORDER BY song_order NULLS LAST, s.song_id))::INT
           AS position
FROM lookup_requests JOIN movies USING (movie_id) JOIN songs s USING (movie_id)
WHERE route = 'movie_songs'
