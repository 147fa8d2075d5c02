SELECT commentary_id,
       CASE WHEN length(commentary_text) > 200 THEN left(commentary_text, 200) || '...'
            ELSE commentary_text END AS preview,
       left(commentary_text, 100) || '...' AS hit_preview
FROM commentaries
