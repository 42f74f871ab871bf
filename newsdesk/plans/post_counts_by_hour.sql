-- Original posts per hour of writing and trimmed location, each post once.
WITH readable AS (
    SELECT * FROM posts WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
originals AS (
    SELECT post_id, any_value(location) AS location, any_value(ts) AS ts
    FROM readable WHERE NOT list_contains(json_keys(payload), 'retweeted_status')
    GROUP BY post_id
)
SELECT date_trunc('hour', ts) AS hour,
       CASE WHEN trim(location) <> '' THEN trim(location) END AS location,
       count(*) AS n_posts
FROM originals
GROUP BY ALL
