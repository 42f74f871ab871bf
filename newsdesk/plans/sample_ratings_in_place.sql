-- First ten (user, stars) rows of the Stanford, CA join, by user then stars.
SELECT r.user_id, r.stars
FROM businesses b JOIN reviews r ON b.business_id = r.business_id
WHERE contains(b.full_address, 'Stanford, CA')
ORDER BY r.user_id NULLS FIRST, r.stars NULLS FIRST
LIMIT 10
