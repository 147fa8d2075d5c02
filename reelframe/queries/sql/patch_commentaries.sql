WITH judged AS (
    SELECT *, coalesce(greatest(length(commentary_type), length(language)) <= 50, true) AS ok
    FROM (SELECT DISTINCT * FROM change_requests WHERE request_type = 'patch_commentary')
)
SELECT commentary_id, c.movie_id, c.song_id,
       coalesce(arg_max(r.commentary_type, seq) FILTER (ok AND r.commentary_type IS NOT NULL),
                any_value(c.commentary_type)) AS commentary_type,
       coalesce(arg_max(r.language, seq) FILTER (ok AND r.language IS NOT NULL),
                any_value(c.language)) AS language,
       coalesce(arg_max(r.commentary_text, seq) FILTER (ok AND r.commentary_text IS NOT NULL),
                any_value(c.commentary_text)) AS commentary_text,
       created_at,
       count(*) FILTER (ok) AS applied,
       count(*) FILTER (NOT ok) AS rejected
FROM commentaries c LEFT JOIN judged r USING (commentary_id)
GROUP BY commentary_id, c.movie_id, c.song_id, created_at
