WITH ranked AS (
    SELECT project_state, if(isfinite(current_approval_amount), current_approval_amount, NULL) AS amount,
           1 = row_number() OVER (
               PARTITION BY loan_number
               ORDER BY loaded_at DESC, filename DESC, amount DESC NULLS LAST, project_state DESC NULLS LAST
           ) AS is_current
    FROM loans
)
SELECT project_state, count(*) AS row_count, count(*) FILTER (is_current) AS current_rows,
       coalesce(sum(amount), 0) AS gross_amount,
       coalesce(sum(amount) FILTER (is_current), 0) AS current_amount,
       coalesce(sum(amount) FILTER (NOT is_current), 0) AS surplus_amount
FROM ranked
GROUP BY project_state
