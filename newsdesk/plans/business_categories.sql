-- One row per distinct (business_id, category).
WITH inner_text AS (
    SELECT business_id, regexp_replace(regexp_replace(categories, '^List\(', ''), '\)\z', '') AS body
    FROM businesses
)
SELECT DISTINCT business_id, unnest(string_split(body, ', ')) AS category
FROM inner_text
WHERE body <> ''
