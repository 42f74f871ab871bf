-- Distinct categories of businesses whose address contains 'Palo Alto'.
WITH inner_text AS (
    SELECT regexp_replace(regexp_replace(categories, '^List\(', ''), '\)\z', '') AS body
    FROM businesses
    WHERE contains(full_address, 'Palo Alto')
)
SELECT DISTINCT unnest(string_split(body, ', ')) AS category
FROM inner_text
WHERE body <> ''
