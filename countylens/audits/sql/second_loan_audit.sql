WITH versions AS (
    SELECT *, if(isfinite(current_approval_amount), current_approval_amount, NULL) AS amount,
           nullif(upper(regexp_replace(borrower_name, '[^A-Za-z0-9]', '', 'g')), '') AS name_key,
           nullif(left(borrower_zip, 5), '') AS zip5
    FROM loans
),
latest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY loan_number
        ORDER BY loaded_at DESC, filename DESC, amount DESC, date_approved DESC, jobs_reported DESC,
                 processing_method DESC, borrower_name DESC, borrower_zip DESC
    ) = 1
)
SELECT s.loan_number, count(f.loan_number) OVER (PARTITION BY s.loan_number) AS first_loans,
       f.loan_number AS first_loan_number, (s.date_approved - f.date_approved)::INT AS days_between,
       s.jobs_reported - f.jobs_reported AS jobs_change, s.amount / nullif(f.amount, 0) AS amount_ratio
FROM latest s
LEFT JOIN (FROM latest WHERE processing_method = 'FIRST') f
    ON f.name_key = s.name_key AND f.zip5 = s.zip5 AND f.date_approved <= s.date_approved
WHERE s.processing_method = 'SECOND'
QUALIFY row_number() OVER (PARTITION BY s.loan_number ORDER BY f.date_approved DESC, f.loan_number) = 1
