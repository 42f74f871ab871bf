-- One row per actor phrase and dated role code.
WITH phrases AS (
    SELECT DISTINCT entry_no, upper(trim(p)) AS phrase, roles
    FROM (SELECT entry_no, roles, unnest(list_prepend(root, coalesce(aliases, []))) AS p FROM actors)
    WHERE p IS NOT NULL AND upper(trim(p)) <> ''
),
roles AS (
    SELECT phrase, entry_no, roles, unnest(generate_series(1, len(roles))) AS priority FROM phrases
)
SELECT phrase, entry_no, CAST(priority AS INTEGER) AS priority, roles[priority].code AS code,
       TRY_CAST(strptime(roles[priority].valid_from, '%Y%m%d') AS DATE) AS valid_from,
       TRY_CAST(strptime(roles[priority].valid_to, '%Y%m%d') AS DATE) AS valid_to
FROM roles
