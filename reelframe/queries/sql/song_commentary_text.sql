SELECT request_id, commentary_id, commentary_text
FROM lookup_requests r
LEFT JOIN (SELECT * FROM commentaries JOIN songs USING (song_id)) c
       ON c.song_name = r.song_name
      AND c.commentary_type = coalesce(r.commentary_type, 'long')
      AND c.language = coalesce(r.language, 'Hindi')
WHERE route = 'song_commentary_text'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY commentary_id) = 1
