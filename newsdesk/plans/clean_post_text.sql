-- Printable ASCII, single-spaced text of each original post.
WITH readable AS (
    SELECT * FROM posts WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
originals AS (
    SELECT post_id, any_value(json_extract_string(payload, '$.text')) AS text
    FROM readable WHERE NOT list_contains(json_keys(payload), 'retweeted_status')
    GROUP BY post_id
)
SELECT post_id,
       trim(regexp_replace(regexp_replace(text, '[^\x01-\x7E]', '', 'g'), '\s+', ' ', 'g')) AS clean_text
FROM originals
