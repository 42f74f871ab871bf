-- Top ten by mean stars first, then one business row per kept id.
WITH means AS (
    SELECT business_id, avg(stars) AS avg_stars
    FROM reviews
    GROUP BY business_id
    HAVING count(stars) > 0
),
top AS (
    SELECT business_id, avg_stars FROM means ORDER BY avg_stars DESC, business_id LIMIT 10
),
details AS (
    SELECT business_id, full_address, categories,
           row_number() OVER (PARTITION BY business_id
                              ORDER BY full_address NULLS FIRST, categories NULLS FIRST) AS pick
    FROM businesses
    WHERE business_id IN (SELECT business_id FROM top)
)
SELECT t.business_id, d.full_address, d.categories, t.avg_stars
FROM top t JOIN details d ON t.business_id = d.business_id AND d.pick = 1
