SELECT loan_number, filename, project_state, project_county_name, current_approval_amount,
       state_name, area_fips, area_title
FROM ${located_loans}
LEFT JOIN area_titles USING (area_fips)
