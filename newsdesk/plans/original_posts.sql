-- Original posts: readable JSON objects without a retweeted_status key, once per post id.
WITH readable AS (
    SELECT * FROM posts WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
originals AS (
    SELECT * FROM readable WHERE NOT list_contains(json_keys(payload), 'retweeted_status')
)
SELECT post_id, any_value(user_id) AS user_id, any_value(location) AS location, any_value(ts) AS ts,
       any_value(json_extract_string(payload, '$.text')) AS text
FROM originals
GROUP BY post_id
