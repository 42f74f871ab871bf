-- User and stars of every review of a business with an address in Stanford.
SELECT user_id, stars
FROM reviews
WHERE business_id IN (SELECT business_id FROM businesses WHERE contains(full_address, 'Stanford'))
