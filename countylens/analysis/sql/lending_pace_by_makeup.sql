WITH banded AS (
    SELECT 100 * (total_population - white_population) // total_population AS percent,
           CASE WHEN percent >= 50 THEN '50-100%' WHEN percent >= 25 THEN '25-49%'
                WHEN percent >= 10 THEN '10-24%' ELSE '00-09%' END AS minority_band,
           date_trunc('week', date_approved)::DATE AS week_start,
           amount
    FROM ${located_loans}
    JOIN ${county_demographics} USING (area_fips)
    WHERE total_population > 0 AND white_population >= 0 AND date_approved IS NOT NULL
),
placed AS (SELECT *, cume_dist() OVER (PARTITION BY minority_band ORDER BY week_start) AS share_approved FROM banded)
SELECT minority_band, week_start, count(*) AS row_count, sum(amount) AS amount, share_approved
FROM placed
GROUP BY minority_band, week_start, share_approved
