-- Review count, rated count and mean stars per reviewed business.
SELECT business_id, count(*) AS n_reviews, count(stars) AS n_rated, avg(stars) AS avg_stars
FROM reviews
GROUP BY business_id
