-- One row per document: its date line, story date and day number from 1601.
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
)
SELECT doc_id, date_line, story_date,
       CAST(date_diff('day', DATE '1601-01-01', story_date) + 1 AS INTEGER) AS day_number
FROM docs
