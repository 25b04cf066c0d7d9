SELECT row_number() OVER (
           ORDER BY state, county, wage_adjusted_loan_amount, asian_pop_share, black_pop_share, hispanic_share,
                    native_pop_share, republican_share, urbanicity, white_pop_share, yoy_job_change_pct
       )::INT AS position,
       * EXCLUDE (loan_amount, total_annual_wages)
FROM ${county_features}
QUALIFY position <= 5
