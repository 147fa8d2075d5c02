WITH requests AS (
    SELECT DISTINCT *,
           coalesce(greatest(length(commentary_type), length(language)) <= 50, true) AS ok
    FROM change_requests
)
SELECT commentary_id AS stored_commentary_id, NULL::BIGINT AS created_by, c.movie_id, c.song_id,
       coalesce(arg_max(r.commentary_type, seq) FILTER (ok AND r.commentary_type IS NOT NULL),
                any_value(c.commentary_type)) AS commentary_type,
       coalesce(arg_max(r.language, seq) FILTER (ok AND r.language IS NOT NULL),
                any_value(c.language)) AS language,
       coalesce(arg_max(r.commentary_text, seq) FILTER (ok AND r.commentary_text IS NOT NULL),
                any_value(c.commentary_text)) AS commentary_text
FROM commentaries c
ANTI JOIN (SELECT * FROM requests WHERE request_type = 'delete_commentary') USING (commentary_id)
LEFT JOIN (SELECT * FROM requests WHERE request_type = 'patch_commentary') r USING (commentary_id)
GROUP BY commentary_id, c.movie_id, c.song_id
UNION ALL
SELECT NULL, seq, movie_id, song_id, commentary_type, language, commentary_text
FROM requests r SEMI JOIN movies USING (movie_id)
WHERE request_type = 'create_commentary' AND ok
  AND commentary_type IS NOT NULL AND language IS NOT NULL AND commentary_text IS NOT NULL
  AND (song_id IS NULL
       OR EXISTS (SELECT 1 FROM songs s WHERE s.song_id = r.song_id AND s.movie_id = r.movie_id))
