-- Role nouns as singular and plural phrases; the lowest entry wins a repeated phrase.
WITH base AS (
    SELECT entry_no, upper(trim(phrase)) AS p, plural, trim(code) AS c FROM agents
),
forms AS (
    SELECT entry_no, p AS phrase, 'singular' AS number, c FROM base
    UNION ALL
    SELECT entry_no,
           CASE WHEN plural IS NULL THEN
                    CASE WHEN ends_with(p, 'Y') THEN substring(p, 1, length(p) - 1) || 'IES'
                         WHEN ends_with(p, 'S') THEN p || 'ES' ELSE p || 'S' END
                ELSE upper(trim(plural)) END,
           'plural', c
    FROM base WHERE plural IS NULL OR trim(plural) <> ''
)
SELECT phrase, entry_no, number,
       CASE WHEN starts_with(c, '~') THEN 'suffix' WHEN ends_with(c, '~') THEN 'prefix' END AS kind,
       replace(c, '~', '') AS role
FROM forms
QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY entry_no, number DESC) = 1
