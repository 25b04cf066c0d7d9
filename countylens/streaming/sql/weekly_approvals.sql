SELECT date_trunc('week', date_approved)::DATE AS week_start, project_state, count(*) AS approvals,
       sum(initial_approval_amount) FILTER (isfinite(initial_approval_amount)) AS amount
FROM (SELECT DISTINCT loan_number, date_approved, project_state, initial_approval_amount FROM loans)
WHERE date_approved IS NOT NULL
GROUP BY 1, 2
