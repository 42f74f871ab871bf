-- Salience of unknown person names per batch: sum(tf) * df / N.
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
groups AS (
    SELECT doc_id, sent_pos, regexp_extract_all(ner, '\(([^,()]*),([^()]*)\)', 1) AS types,
           regexp_extract_all(ner, '\(([^,()]*),([^()]*)\)', 2) AS toks
    FROM sentences WHERE ner IS NOT NULL
),
person_groups AS (
    SELECT doc_id, types[i] AS ent_type, toks[i] AS tok
    FROM (SELECT *, unnest(generate_series(1, len(types))) AS i FROM groups)
),
persons AS (
    SELECT DISTINCT doc_id, upper(trim(unnest(string_split(tok, '|')))) AS name
    FROM person_groups WHERE ent_type = 'PERSON'
),
person_tokens AS (
    SELECT doc_id, name FROM persons
    WHERE name <> '' AND name NOT IN ('THE', 'A', 'AN', 'OF', 'IN', 'AT', 'OUT')
),
known AS (
    SELECT DISTINCT w AS word
    FROM (SELECT unnest(string_split(upper(n), ' ')) AS w
          FROM (SELECT unnest(list_prepend(root, coalesce(aliases, []))) AS n FROM actors))
    WHERE length(w) >= 2
),
candidates AS (
    SELECT doc_id, name FROM person_tokens WHERE name NOT IN (SELECT word FROM known)
),
text_tokens AS (
    SELECT doc_id, upper(unnest(list_filter(string_split_regex(trim(sentence), '\s+'), lambda t: t <> ''))) AS name FROM sentences
),
counts AS (
    SELECT t.doc_id, t.name, count(*) AS n
    FROM text_tokens t JOIN candidates c ON t.doc_id = c.doc_id AND t.name = c.name
    GROUP BY ALL
),
batches AS (SELECT DISTINCT doc_id, batch FROM sentences),
mentions AS (
    SELECT c.doc_id, b.batch, c.name, CAST(coalesce(k.n, 0) AS BIGINT) AS n
    FROM candidates c
    LEFT JOIN counts k ON c.doc_id = k.doc_id AND c.name = k.name
    JOIN batches b ON c.doc_id = b.doc_id
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY doc_id) AS tf, sum(n) OVER (PARTITION BY doc_id) AS total
    FROM mentions
),
counted AS (SELECT * FROM shares WHERE total > 0),
per_batch AS (SELECT batch, count(DISTINCT doc_id) AS big_n FROM counted GROUP BY batch),
scores AS (
    SELECT c.batch, c.name, sum(c.tf) * count(DISTINCT c.doc_id) / any_value(p.big_n) AS score,
           CAST(count(DISTINCT c.doc_id) AS BIGINT) AS df
    FROM counted c JOIN per_batch p ON c.batch = p.batch
    GROUP BY c.batch, c.name
)
SELECT batch, name, score, df FROM scores
