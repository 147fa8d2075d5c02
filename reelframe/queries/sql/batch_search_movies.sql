WITH searches AS (
    SELECT *, '%' || lower(term) || '%' AS pattern,
           coalesce(page_skip, 0)::BIGINT AS skipped, coalesce(page_limit, 20) AS shown
    FROM saved_searches
    WHERE route = 'movies' AND term <> '' AND skipped >= 0 AND shown BETWEEN 1 AND 100
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY movie_name, movie_id) AS position,
       movie_id, movie_name, director,
       (SELECT string_agg(cast_name, ', ' ORDER BY cast_name)
        FROM movie_cast l JOIN cast_members USING (cast_id)
        WHERE l.movie_id = m.movie_id) AS cast_list
FROM (
    SELECT search_id, skipped, shown, movie_id
    FROM searches JOIN movies
      ON lower(movie_name) LIKE pattern ESCAPE '\' OR lower(director) LIKE pattern ESCAPE '\'
    UNION
    SELECT search_id, skipped, shown, movie_id
    FROM searches JOIN cast_members ON lower(cast_name) LIKE pattern ESCAPE '\'
    JOIN movie_cast USING (cast_id)
) JOIN movies m USING (movie_id)
QUALIFY position > skipped AND position <= skipped + shown
