WITH searches AS (
    SELECT *, '%' || lower(term) || '%' AS pattern,
           coalesce(page_skip, 0)::BIGINT AS skipped, coalesce(page_limit, 20) AS shown
    FROM saved_searches
    WHERE route = 'commentaries' AND term <> '' AND skipped >= 0 AND shown BETWEEN 1 AND 100
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY movie_name, commentary_id) AS position,
       commentary_id, movie_name, coalesce(song_name, 'Movie') AS subject,
       c.commentary_type, c.language, commentary_text
FROM commentaries c JOIN movies USING (movie_id) LEFT JOIN songs USING (song_id)
JOIN searches s ON lower(commentary_text) LIKE pattern ESCAPE '\'
WHERE coalesce(s.commentary_type, '') IN ('', c.commentary_type)
  AND coalesce(s.language, '') IN ('', c.language)
QUALIFY position > skipped AND position <= skipped + shown
