WITH every_row AS (
    SELECT 'movies' AS source FROM movies
    UNION ALL SELECT 'songs' FROM songs
    UNION ALL SELECT 'cast_members' FROM cast_members
    UNION ALL SELECT 'commentaries' FROM commentaries
)
SELECT count(*) FILTER (source = 'movies') AS movies,
       count(*) FILTER (source = 'songs') AS songs,
       count(*) FILTER (source = 'cast_members') AS cast_members,
       count(*) FILTER (source = 'commentaries') AS commentaries
FROM every_row
