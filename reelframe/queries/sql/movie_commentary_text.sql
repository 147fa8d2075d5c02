SELECT request_id, commentary_id, commentary_text
FROM lookup_requests r
LEFT JOIN (SELECT * FROM commentaries JOIN movies USING (movie_id) WHERE song_id IS NULL) c
       ON c.movie_name = r.movie_name
      AND c.commentary_type = coalesce(r.commentary_type, 'long')
      AND c.language = coalesce(r.language, 'Hindi')
WHERE route = 'movie_commentary_text'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY commentary_id) = 1
