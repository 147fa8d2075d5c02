WITH requests AS (
    SELECT DISTINCT seq, song_id, song_name, song_order,
           coalesce(length(song_name) > 255, false) AS invalid
    FROM change_requests WHERE request_type = 'patch_song'
), renames AS (
    SELECT r.*, s.movie_id FROM requests r JOIN songs s USING (song_id)
    WHERE NOT invalid AND r.song_name <> s.song_name AND s.movie_id IS NOT NULL
), clashes AS (
    SELECT seq FROM renames SEMI JOIN songs USING (movie_id, song_name)
    UNION
    SELECT seq FROM renames
    QUALIFY song_id <> first(song_id) OVER (PARTITION BY movie_id, song_name ORDER BY seq)
), judged AS (
    SELECT *, NOT invalid AND seq NOT IN (SELECT seq FROM clashes) AS ok FROM requests
)
SELECT song_id, movie_id,
       coalesce(arg_max(r.song_name, seq) FILTER (ok AND r.song_name IS NOT NULL),
                any_value(s.song_name)) AS song_name,
       coalesce(arg_max(r.song_order, seq) FILTER (ok AND r.song_order IS NOT NULL),
                any_value(s.song_order)) AS song_order,
       count(*) FILTER (ok) AS applied,
       count(*) FILTER (NOT ok) AS rejected
FROM songs s LEFT JOIN judged r USING (song_id)
GROUP BY song_id, movie_id
