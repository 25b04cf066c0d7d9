-- Every loan row with its finite current amount, its state name and the smallest county code that it matches.
SELECT loans.*, if(isfinite(current_approval_amount), current_approval_amount, NULL) AS amount, state_name, area_fips
FROM loans
LEFT JOIN state_crosswalk ON stusab = project_state
LEFT JOIN (
    SELECT state_name, project_county_name, min(area_fips) AS area_fips FROM ${county_bridge} GROUP BY 1, 2
) USING (state_name, project_county_name)
