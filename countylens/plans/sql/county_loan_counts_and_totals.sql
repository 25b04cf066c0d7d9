SELECT state_name, project_county_name, count(*) AS row_count,
       sum(initial_approval_amount) FILTER (isfinite(initial_approval_amount)) AS initial_approval_amount,
       sum(current_approval_amount) FILTER (isfinite(current_approval_amount)) AS current_approval_amount,
       sum(payroll_proceed) FILTER (isfinite(payroll_proceed)) AS payroll_proceed,
       sum(forgiveness_amount) FILTER (isfinite(forgiveness_amount)) AS forgiveness_amount
FROM loans
JOIN state_crosswalk ON stusab = project_state
GROUP BY state_name, project_county_name
HAVING project_county_name IS NOT NULL
