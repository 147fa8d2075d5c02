WITH judged AS (
    SELECT seq, movie_id,
           CASE WHEN movie_id IS NULL THEN 'invalid'
                WHEN movie_id NOT IN (SELECT movie_id FROM movies)
                  OR seq > min(seq) OVER (PARTITION BY movie_id) THEN 'not_found'
                ELSE 'ok' END AS outcome
    FROM (SELECT DISTINCT * FROM change_requests WHERE request_type = 'delete_movie')
), reached AS (
    SELECT commentary_id, seq FROM commentaries JOIN judged USING (movie_id) WHERE outcome = 'ok'
    UNION ALL
    SELECT commentary_id, seq
    FROM songs JOIN judged USING (movie_id) JOIN commentaries USING (song_id) WHERE outcome = 'ok'
), removed AS (
    SELECT min(seq) AS seq FROM reached GROUP BY commentary_id
)
SELECT *,
       (SELECT count(*) FROM movie_cast l WHERE l.movie_id = j.movie_id AND outcome = 'ok')
           AS cast_links,
       (SELECT count(*) FROM songs s WHERE s.movie_id = j.movie_id AND outcome = 'ok') AS songs,
       (SELECT count(*) FROM removed r WHERE r.seq = j.seq) AS commentaries
FROM judged j
