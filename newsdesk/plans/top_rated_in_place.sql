-- Top ten (id, address, categories) groups in Palo Alto, CA; the join multiplies repeated rows.
SELECT b.business_id, b.full_address, b.categories, avg(r.stars) AS avg_stars
FROM businesses b JOIN reviews r ON b.business_id = r.business_id
WHERE contains(b.full_address, 'Palo Alto, CA')
GROUP BY b.business_id, b.full_address, b.categories
HAVING count(r.stars) > 0
ORDER BY avg_stars DESC, business_id NULLS FIRST, full_address NULLS FIRST, categories NULLS FIRST
LIMIT 10
