-- Per day, the three hashtags that rise most above their daily mean of the seven days before.
WITH originals AS (
    SELECT post_id, any_value(ts) AS ts, any_value(json_extract_string(payload, '$.text')) AS text
    FROM (SELECT * FROM posts WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
    WHERE NOT list_contains(json_keys(payload), 'retweeted_status')
    GROUP BY post_id
),
used AS (
    SELECT DISTINCT post_id, CAST(ts AS DATE) AS day,
           lower(unnest(regexp_extract_all(text, '#([\p{L}\p{Nd}_]+)', 1))) AS hashtag
    FROM originals
),
daily AS (SELECT day, hashtag, count(*) AS n_posts FROM used GROUP BY ALL),
compared AS (
    SELECT d.day, d.hashtag, d.n_posts, coalesce(sum(b.n_posts), 0) AS week
    FROM daily d LEFT JOIN daily b ON b.hashtag = d.hashtag AND b.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * n_posts - week DESC, hashtag) AS rank
    FROM compared WHERE 7 * n_posts > week
)
SELECT day, rank, hashtag, n_posts, week / 7.0 AS usual FROM ranked WHERE rank <= 3
