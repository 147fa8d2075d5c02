WITH requests AS (
    SELECT *, coalesce(
                (release_date IS NOT NULL
                 AND (NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      OR release_date LIKE '0000%' OR try_cast(release_date AS DATE) IS NULL))
                OR list_count(cast_names) < len(cast_names)
                OR greatest(length(movie_name), length(director), length(producer),
                            length(music_director), length(lyricist),
                            list_max([length(n) FOR n IN cast_names])) > 255, false) AS invalid
    FROM (SELECT DISTINCT * FROM change_requests WHERE request_type = 'patch_movie')
), renames AS (
    SELECT r.* FROM requests r JOIN movies m USING (movie_id)
    WHERE NOT invalid AND r.movie_name <> m.movie_name
), clashes AS (
    SELECT seq FROM renames
    QUALIFY movie_name IN (SELECT movie_name FROM movies)
         OR movie_id <> first(movie_id) OVER (PARTITION BY movie_name ORDER BY seq)
), judged AS (
    SELECT *, NOT invalid AND seq NOT IN (SELECT seq FROM clashes) AS ok FROM requests
)
SELECT movie_id,
       coalesce(arg_max(r.movie_name, seq) FILTER (ok AND r.movie_name IS NOT NULL),
                any_value(m.movie_name)) AS movie_name,
       coalesce(arg_max(r.release_date, seq) FILTER (ok AND r.release_date IS NOT NULL)::DATE,
                any_value(m.release_date)) AS release_date,
       coalesce(arg_max(r.director, seq) FILTER (ok AND r.director IS NOT NULL),
                any_value(m.director)) AS director,
       coalesce(arg_max(r.producer, seq) FILTER (ok AND r.producer IS NOT NULL),
                any_value(m.producer)) AS producer,
       coalesce(arg_max(r.music_director, seq) FILTER (ok AND r.music_director IS NOT NULL),
                any_value(m.music_director)) AS music_director,
       coalesce(arg_max(r.lyricist, seq) FILTER (ok AND r.lyricist IS NOT NULL),
                any_value(m.lyricist)) AS lyricist,
       any_value(created_at) AS created_at,
       count(*) FILTER (ok) AS applied,
       count(*) FILTER (NOT ok) AS rejected
FROM movies m LEFT JOIN judged r USING (movie_id)
GROUP BY movie_id
