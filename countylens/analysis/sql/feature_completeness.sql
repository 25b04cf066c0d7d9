WITH input AS (
    SELECT * EXCLUDE (loan_amount, total_annual_wages), if(wage_adjusted_loan_amount > 0, 1, NULL) AS log_target
    FROM ${county_features}
),
gaps AS (SELECT COLUMNS(*) IS NULL AS '\0' FROM input),
counts AS (
    SELECT count(*) AS row_count, count(nullif(COLUMNS(*), false)) AS '\0'
    FROM (SELECT *, greatest(*COLUMNS(*)) AS "any" FROM gaps)
)
SELECT column_name, row_count, missing, missing = 0 AS passed
FROM counts UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
