-- Each county spelling on loans of a listed state that is no territory, with its match key.
WITH overrides (reported, meant, only_in) AS (
    VALUES ('BRISTOL', 'BRISTOL city', 'VA'), ('RADFORD', 'RADFORD city', 'VA'), ('EMPORIA', 'EMPORIA city', 'VA'),
           ('SALEM', 'SALEM city', 'VA'), ('PINE RIDGE', 'OGLALA LAKOTA', 'SD'), ('DONA ANA', 'Doña Ana', NULL)
),
spellings AS (
    SELECT DISTINCT project_state, state_name, project_county_name
    FROM loans
    JOIN state_crosswalk ON stusab = project_state
    WHERE project_county_name IS NOT NULL AND stusab NOT IN ('PR', 'MP', 'AE', 'VI', 'AS', 'GU')
)
SELECT spellings.*,
       translate(regexp_replace(lower(coalesce(meant, project_county_name)), '^st |^sainte', 'saint'), ' -''', '')
           AS match_key
FROM spellings
LEFT JOIN overrides ON reported = project_county_name AND coalesce(only_in, project_state) = project_state
