-- Greedy whole-line split into four '::' fields; the rating parsed when finite.
WITH matched AS (
    SELECT regexp_extract(line, '^([^\n]*)::([^\n]*)::([^\n]*)::([^\n]*)\z', 1) AS user_text,
           regexp_extract(line, '^([^\n]*)::([^\n]*)::([^\n]*)::([^\n]*)\z', 2) AS item_text,
           trim(regexp_extract(line, '^([^\n]*)::([^\n]*)::([^\n]*)::([^\n]*)\z', 3)) AS rating_text,
           regexp_extract(line, '^([^\n]*)::([^\n]*)::([^\n]*)::([^\n]*)\z', 4) AS ts_text
    FROM rating_lines
    WHERE regexp_matches(line, '^([^\n]*)::([^\n]*)::([^\n]*)::([^\n]*)\z')
)
SELECT user_text, item_text,
       CASE WHEN regexp_full_match(rating_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(rating_text AS DOUBLE))
            THEN TRY_CAST(rating_text AS DOUBLE) END AS rating,
       ts_text
FROM matched
