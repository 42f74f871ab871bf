-- The ten businesses with the highest mean stars; ties by id.
WITH means AS (
    SELECT business_id, avg(stars) AS avg_stars
    FROM reviews
    GROUP BY business_id
    HAVING count(stars) > 0
)
SELECT CAST(row_number() OVER (ORDER BY avg_stars DESC, business_id) AS INTEGER) AS rank,
       business_id, avg_stars
FROM means
ORDER BY avg_stars DESC, business_id
LIMIT 10
