-- Each named census county with its code and match key.
WITH counties AS (
    SELECT DISTINCT stname AS state_name, ctyname,
           left(printf('%02d', state), 2) || left(printf('%03d', county), 3) AS area_fips
    FROM census_estimates
    WHERE ctyname IS NOT NULL
),
without_kind AS (
    SELECT *, regexp_replace(
        lower(ctyname), ' (county|parish|city and borough|borough|municipality|census area)', ''
    ) AS bare
    FROM counties
)
SELECT state_name, ctyname, area_fips, translate(regexp_replace(bare, 'ste?\. |^st ', 'saint'), ' -''', '') AS match_key
FROM without_kind
