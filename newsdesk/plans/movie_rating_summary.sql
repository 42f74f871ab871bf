-- Count and mean of valid ratings per catalogued movie.
WITH fields AS (
    SELECT string_split(regexp_replace(line, '\r\z', ''), '::') AS p FROM rating_lines
),
trimmed AS (
    SELECT trim(p[1]) AS u, trim(p[2]) AS i, trim(p[3]) AS r, trim(p[4]) AS t, len(p) AS n FROM fields
),
ratings AS (
    SELECT TRY_CAST(i AS BIGINT) AS item_id, TRY_CAST(r AS DOUBLE) AS rating
    FROM trimmed
    WHERE n = 4
      AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
      AND regexp_full_match(i, '[+-]?[0-9]+') AND TRY_CAST(i AS BIGINT) IS NOT NULL
      AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
      AND regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(r AS DOUBLE))
)
SELECT m.item_id, m.title, m.genres, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM movies m JOIN ratings r ON m.item_id = r.item_id
GROUP BY m.item_id, m.title, m.genres
