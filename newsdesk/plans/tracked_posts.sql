-- Original posts with a tracked term among their tokens, or by a followed author.
WITH readable AS (
    SELECT * FROM posts WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
originals AS (
    SELECT post_id, any_value(user_id) AS user_id, any_value(json_extract_string(payload, '$.text')) AS text
    FROM readable WHERE NOT list_contains(json_keys(payload), 'retweeted_status')
    GROUP BY post_id
),
tokens AS (
    SELECT *, list_transform(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_#]+'),
                             lambda w: regexp_replace(w, '^#+', '')) AS toks
    FROM originals
)
SELECT post_id, user_id, text, coalesce(list_has_any(toks, ['ceasefire', 'election']), false) AS matched
FROM tokens
WHERE coalesce(list_has_any(toks, ['ceasefire', 'election']), false) OR user_id IN (10000000000)
