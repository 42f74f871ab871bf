-- The code each dictionary actor named in an article held on the story date.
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
lex AS (
    SELECT DISTINCT entry_no, upper(trim(p)) AS phrase, roles
    FROM (SELECT entry_no, roles, unnest(list_prepend(root, coalesce(aliases, []))) AS p FROM actors)
    WHERE p IS NOT NULL AND upper(trim(p)) <> ''
),
lex_roles AS (
    SELECT phrase, entry_no, CAST(priority AS INTEGER) AS priority, roles[priority].code AS code,
           TRY_CAST(strptime(roles[priority].valid_from, '%Y%m%d') AS DATE) AS valid_from,
           TRY_CAST(strptime(roles[priority].valid_to, '%Y%m%d') AS DATE) AS valid_to
    FROM (SELECT phrase, entry_no, roles, unnest(generate_series(1, len(roles))) AS priority FROM lex)
),
winners AS (SELECT phrase, max(entry_no) AS entry_no FROM lex_roles GROUP BY phrase),
roles AS (SELECT l.* FROM lex_roles l JOIN winners w ON l.phrase = w.phrase AND l.entry_no = w.entry_no),
padded AS (
    SELECT doc_id, story_date,
           ' ' || array_to_string(list_transform(list_filter(string_split_regex(trim(sentence), '\s+'), lambda t: t <> ''), lambda t: upper(t)), ' ') || ' ' AS text
    FROM sentences
),
mentions AS (
    SELECT DISTINCT p.doc_id, r.phrase, p.story_date
    FROM padded p JOIN (SELECT DISTINCT phrase FROM roles) r ON contains(p.text, ' ' || r.phrase || ' ')
)
SELECT m.doc_id, m.phrase, m.story_date,
       coalesce(arg_min(r.code, r.priority) FILTER (WHERE (r.valid_from IS NOT NULL OR r.valid_to IS NOT NULL)
                                                      AND (r.valid_from IS NULL OR m.story_date >= r.valid_from)
                                                      AND (r.valid_to IS NULL OR m.story_date < r.valid_to)),
                arg_min(r.code, r.priority) FILTER (WHERE r.valid_from IS NULL AND r.valid_to IS NULL)) AS code
FROM mentions m JOIN roles r ON m.phrase = r.phrase
GROUP BY m.doc_id, m.phrase, m.story_date
