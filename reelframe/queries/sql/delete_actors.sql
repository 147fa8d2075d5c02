WITH doomed AS (SELECT cast_id FROM cast_members WHERE contains(lower(cast_name), 'dral'))
SELECT 'cast_members' AS table_name, cast_id, NULL::BIGINT AS movie_id, cast_name
FROM cast_members ANTI JOIN doomed USING (cast_id)
UNION ALL
SELECT DISTINCT 'movie_cast', cast_id, movie_id, NULL
FROM movie_cast ANTI JOIN doomed USING (cast_id)
