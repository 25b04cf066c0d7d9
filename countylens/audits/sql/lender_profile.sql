WITH lent AS (
    SELECT *, if(isfinite(current_approval_amount), current_approval_amount, NULL) AS dollars,
           count(*) OVER (PARTITION BY originating_lender_id, originating_lender) AS so_named
    FROM loans
)
SELECT originating_lender_id,
       first(originating_lender ORDER BY so_named DESC, originating_lender)
           FILTER (originating_lender IS NOT NULL) AS lender_name,
       count(*) AS row_count,
       count(DISTINCT loan_number) AS loan_count,
       count(DISTINCT (project_state, project_county_name))
           FILTER (project_state || project_county_name IS NOT NULL) AS places,
       sum(dollars) AS amount,
       median(dollars) AS median_amount,
       sum(dollars) / nullif(sum(sum(dollars)) OVER (), 0) AS amount_share,
       count(*) FILTER (forgiveness_amount > 0 AND isfinite(forgiveness_amount)) / count(*) AS forgiven_share
FROM lent
GROUP BY originating_lender_id
