-- The five smallest business ids of either table with both sorted bags of rows.
WITH keys AS (
    SELECT business_id
    FROM (SELECT business_id FROM reviews UNION SELECT business_id FROM businesses)
    ORDER BY business_id
    LIMIT 5
),
r AS (
    SELECT business_id,
           list({'review_id': review_id, 'user_id': user_id, 'business_id': business_id, 'stars': stars}
                ORDER BY review_id NULLS FIRST, user_id NULLS FIRST, business_id NULLS FIRST, stars NULLS FIRST)
               AS reviews
    FROM reviews WHERE business_id IN (SELECT business_id FROM keys)
    GROUP BY business_id
),
b AS (
    SELECT business_id,
           list({'business_id': business_id, 'full_address': full_address, 'categories': categories}
                ORDER BY business_id NULLS FIRST, full_address NULLS FIRST, categories NULLS FIRST)
               AS businesses
    FROM businesses WHERE business_id IN (SELECT business_id FROM keys)
    GROUP BY business_id
)
SELECT k.business_id,
       coalesce(r.reviews, []) AS reviews,
       coalesce(b.businesses, []) AS businesses
FROM keys k LEFT JOIN r ON k.business_id = r.business_id LEFT JOIN b ON k.business_id = b.business_id
