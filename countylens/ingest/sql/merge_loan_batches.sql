WITH batched AS (SELECT *, loaded_at >= TIMESTAMPTZ '2023-03-01 00:00:00+00' AS is_late FROM loans)
SELECT loan_number, filename, loan_status, current_approval_amount, forgiveness_amount,
       CASE WHEN NOT is_late THEN 'kept'
            WHEN bool_and(is_late) OVER (PARTITION BY loan_number) THEN 'inserted'
            ELSE 'updated' END AS action
FROM batched
QUALIFY 1 = row_number() OVER (
    PARTITION BY loan_number
    ORDER BY loaded_at DESC, filename DESC, current_approval_amount DESC NULLS LAST,
             forgiveness_amount DESC NULLS LAST, loan_status DESC NULLS LAST
)
