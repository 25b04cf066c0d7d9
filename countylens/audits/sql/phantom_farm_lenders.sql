WITH rated AS (
    SELECT originating_lender_id, starts_with(naics_code, '11') AS is_farm,
           avg(is_farm::INT) OVER (PARTITION BY project_state, project_county_name) AS rate
    FROM loans
    WHERE originating_lender_id IS NOT NULL AND naics_code || project_state || project_county_name IS NOT NULL
)
SELECT originating_lender_id, count(*) AS row_count, count(*) FILTER (is_farm) AS farm_rows, sum(rate) AS expected,
       (farm_rows - expected) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z
FROM rated
GROUP BY originating_lender_id
