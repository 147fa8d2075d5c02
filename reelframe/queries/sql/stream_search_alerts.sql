SELECT search_id, commentary_id, movie_name, c.created_at
FROM commentaries c JOIN movies USING (movie_id)
JOIN saved_searches s ON lower(commentary_text) LIKE '%' || lower(term) || '%' ESCAPE '\'
WHERE route = 'commentaries' AND term <> ''
  AND coalesce(s.commentary_type, '') IN ('', c.commentary_type)
  AND coalesce(s.language, '') IN ('', c.language)
