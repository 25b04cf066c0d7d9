-- The county features, each row with the code through which it was joined.
WITH lending AS (
    SELECT area_fips, census_county_name AS county, state_name AS state, current_approval_amount AS loan_amount
    FROM ${county_loan_totals}
    JOIN ${county_bridge} USING (state_name, project_county_name)
),
people AS (SELECT *, nullif(total_population, 0) AS residents FROM ${county_demographics})
SELECT area_fips, county, state, urbanicity, loan_amount, total_annual_wages, yoy_job_change_pct,
       loan_amount / total_annual_wages AS wage_adjusted_loan_amount,
       white_population / residents AS white_pop_share,
       black_population / residents AS black_pop_share,
       asian_population / residents AS asian_pop_share,
       (native_american_population + native_hawaiian_pacific_islander_population) / residents AS native_pop_share,
       hispanic_population / residents AS hispanic_share,
       republican / nullif(total, 0) AS republican_share
FROM lending
JOIN people USING (area_fips)
JOIN ${county_wages} USING (area_fips)
JOIN ${county_votes} USING (area_fips)
JOIN ${county_urbanicity} USING (area_fips)
