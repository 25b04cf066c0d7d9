-- The exact counts that the borrower sketches estimate.
WITH named AS (
    SELECT area_fips, area_fips[:2] AS state_code,
           upper(regexp_replace(borrower_name, '[^A-Za-z0-9]', '', 'g')) AS name,
           upper(regexp_replace(borrower_address, '[^A-Za-z0-9]', '', 'g')) AS address
    FROM ${located_loans}
)
SELECT ['county', 'state', NULL, 'all'][1 + grouping(state_code, area_fips)] AS level,
       coalesce(area_fips, state_code, 'ALL') AS area,
       count(*) AS row_count, count(DISTINCT (name, address)) AS borrowers
FROM named
WHERE area_fips IS NOT NULL AND name != '' AND address != ''
GROUP BY ROLLUP (state_code, area_fips)
HAVING count(*) > 0
