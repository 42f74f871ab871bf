-- Mean stars per category over rated reviews; each (business, category) pair once.
WITH inner_text AS (
    SELECT business_id, regexp_replace(regexp_replace(categories, '^List\(', ''), '\)\z', '') AS body
    FROM businesses
),
pairs AS (
    SELECT DISTINCT business_id, unnest(string_split(body, ', ')) AS category
    FROM inner_text WHERE body <> ''
)
SELECT p.category, count(*) AS n_reviews, avg(r.stars) AS avg_stars
FROM pairs p JOIN reviews r ON p.business_id = r.business_id
WHERE r.stars IS NOT NULL
GROUP BY p.category
