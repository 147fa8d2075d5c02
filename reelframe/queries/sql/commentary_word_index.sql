SELECT language, word, count(*) AS occurrences, count(DISTINCT commentary_id) AS commentary_count,
       count(DISTINCT movie_id) AS movie_count, min(commentary_id) AS first_commentary_id
FROM (SELECT *, unnest(regexp_extract_all(lower(commentary_text), '[\p{L}\p{M}\p{N}]+')) AS word
      FROM commentaries)
GROUP BY language, word
