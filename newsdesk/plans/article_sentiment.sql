-- Class and label of each article's longest scored sentence.
WITH firsts AS (
    SELECT * FROM articles
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY batch) = 1
),
docs AS (
    SELECT *,
        CASE
            WHEN regexp_matches(dl, '^(?:[A-Za-z]+,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(?:\s.*)?$')
                THEN TRY_CAST(format('{:04d}-{:02d}-{:02d}', CAST(regexp_extract(dl, '^(?:[A-Za-z]+,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(?:\s.*)?$', 3) AS INT), list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], upper(regexp_extract(dl, '^(?:[A-Za-z]+,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(?:\s.*)?$', 2))), CAST(regexp_extract(dl, '^(?:[A-Za-z]+,\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})(?:\s.*)?$', 1) AS INT)) AS DATE)
            WHEN regexp_matches(dl, '^(\d{4})-(\d{2})-(\d{2})')
                THEN TRY_CAST(format('{:04d}-{:02d}-{:02d}', CAST(regexp_extract(dl, '^(\d{4})-(\d{2})-(\d{2})', 1) AS INT), CAST(regexp_extract(dl, '^(\d{4})-(\d{2})-(\d{2})', 2) AS INT), CAST(regexp_extract(dl, '^(\d{4})-(\d{2})-(\d{2})', 3) AS INT)) AS DATE)
            WHEN regexp_matches(dl, '^(\d{4})(\d{2})(\d{2})$')
                THEN TRY_CAST(format('{:04d}-{:02d}-{:02d}', CAST(regexp_extract(dl, '^(\d{4})(\d{2})(\d{2})$', 1) AS INT), CAST(regexp_extract(dl, '^(\d{4})(\d{2})(\d{2})$', 2) AS INT), CAST(regexp_extract(dl, '^(\d{4})(\d{2})(\d{2})$', 3) AS INT)) AS DATE)
            WHEN regexp_matches(dl, '^(\d{2})(\d{2})(\d{2})$')
                THEN TRY_CAST(format('{:04d}-{:02d}-{:02d}', CASE WHEN CAST(regexp_extract(dl, '^(\d{2})(\d{2})(\d{2})$', 1) AS INT) <= 30 THEN 2000 ELSE 1900 END + CAST(regexp_extract(dl, '^(\d{2})(\d{2})(\d{2})$', 1) AS INT), CAST(regexp_extract(dl, '^(\d{2})(\d{2})(\d{2})$', 2) AS INT), CAST(regexp_extract(dl, '^(\d{2})(\d{2})(\d{2})$', 3) AS INT)) AS DATE)
        END AS story_date
    FROM (SELECT *, trim(date_line) AS dl FROM firsts)
),
positions AS (
    SELECT doc_id, batch, story_date, sentences, unnest(generate_series(1, len(sentences))) AS sent_pos
    FROM docs
    WHERE story_date IS NOT NULL AND sentences IS NOT NULL AND len(sentences) > 0
),
sentences AS (
    SELECT doc_id, batch, story_date, CAST(sent_pos AS INTEGER) AS sent_pos,
           sentences[sent_pos].sentence_id AS sentence_id, sentences[sent_pos].sentence AS sentence,
           sentences[sent_pos].parse_sentence AS parse_sentence, sentences[sent_pos].ner AS ner,
           sentences[sent_pos].sentiment AS sentiment
    FROM positions
),
best AS (
    SELECT doc_id, arg_max(sentiment, (length(coalesce(sentence, '')), -sent_pos)) AS sentiment
    FROM sentences WHERE sentiment IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, sentiment,
       CASE WHEN sentiment IN (0, 1) THEN 'sad' WHEN sentiment = 2 THEN 'Neutral'
            WHEN sentiment IN (3, 4) THEN 'Happy' END AS label
FROM best
