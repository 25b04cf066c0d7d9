WITH lending AS (SELECT area_fips, count(*) AS loans, sum(amount) AS dollars FROM ${located_loans} GROUP BY 1),
payroll AS (SELECT area_fips, sum(total_annual_wages)::BIGINT AS total_annual_wages FROM ${county_wages} GROUP BY 1),
rates AS (
    SELECT area_fips, coalesce(loans, 0) AS row_count, coalesce(dollars, 0) AS amount, total_annual_wages,
           amount / total_annual_wages AS wage_adjusted_amount,
           amount / nullif(total_population, 0) AS amount_per_resident
    FROM ${county_demographics}
    LEFT JOIN lending USING (area_fips)
    LEFT JOIN payroll USING (area_fips)
)
SELECT *,
       if(wage_adjusted_amount IS NULL, NULL,
          rank() OVER (PARTITION BY area_fips[:2] ORDER BY wage_adjusted_amount DESC NULLS LAST))::INT AS state_rank
FROM rates
