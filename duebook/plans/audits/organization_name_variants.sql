WITH names AS (
    SELECT business, district, center, parent_company, company, area FROM users
    UNION ALL BY NAME
    SELECT business, district, center FROM user_orgs
), spellings AS (
    SELECT level, name, count(*) AS name_rows,
           lower(regexp_replace(name, '^[ \t\r\n\x{a0}\x{3000}]+|[ \t\r\n\x{a0}\x{3000}]+$', '', 'g')) AS unit
    FROM (UNPIVOT names ON COLUMNS(*) INTO NAME level VALUE name)
    GROUP BY level, name
)
SELECT level, name, name_rows, first(name) OVER common AS usual_name, first(name_rows) OVER common AS usual_name_rows
FROM spellings
WINDOW common AS (PARTITION BY level, unit ORDER BY name_rows DESC, name)
QUALIFY name <> usual_name
