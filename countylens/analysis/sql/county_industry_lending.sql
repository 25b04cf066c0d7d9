WITH lending AS (
    SELECT area_fips, naics_code, count(*) AS row_count, sum(amount) AS amount,
           sum(jobs_reported)::BIGINT AS jobs_claimed
    FROM ${located_loans}
    WHERE area_fips IS NOT NULL AND naics_code SIMILAR TO '[0-9]{6}'
    GROUP BY 1, 2
),
recorded AS (
    SELECT lpad(area_fips, 5, '0') AS area_fips, industry_code AS naics_code,
           (sum(total_annual_wages) FILTER (year = 2019))::BIGINT AS wages_2019,
           (sum(annual_avg_emplvl) FILTER (year = 2019))::BIGINT AS jobs_2019,
           (sum(annual_avg_emplvl) FILTER (year = 2020))::BIGINT AS jobs_2020
    FROM annual_wages
    WHERE own_code = 5 AND disclosure_code IS DISTINCT FROM 'N'
    GROUP BY 1, 2
)
SELECT *, amount / nullif(wages_2019, 0) AS wage_adjusted_amount, jobs_claimed / nullif(jobs_2019, 0) AS claim_ratio,
       (jobs_2020 - jobs_2019) / nullif(jobs_2019, 0) AS job_change
FROM lending
LEFT JOIN recorded USING (area_fips, naics_code)
