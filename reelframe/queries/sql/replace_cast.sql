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
), lists AS (
    SELECT movie_id, max(seq) AS replaced_by, arg_max(cast_names, seq) AS names
    FROM judged
    WHERE ok AND cast_names IS NOT NULL
    GROUP BY movie_id
), credits AS (
    SELECT movie_id, unnest(list_distinct(names)) AS cast_name FROM lists
    UNION ALL
    SELECT movie_id, cast_name
    FROM movie_cast JOIN cast_members USING (cast_id) ANTI JOIN lists USING (movie_id)
)
SELECT movie_id, replaced_by,
       coalesce(list(cast_name ORDER BY cast_name) FILTER (cast_name IS NOT NULL), [])
           AS cast_names,
       (count(cast_name) FILTER (cast_name NOT IN (SELECT cast_name FROM cast_members)))::INT
           AS new_actors
FROM movies LEFT JOIN lists USING (movie_id) LEFT JOIN credits USING (movie_id)
GROUP BY movie_id, replaced_by
