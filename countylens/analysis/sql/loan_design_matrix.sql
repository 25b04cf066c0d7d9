WITH usable AS (
    SELECT * FROM loans
    WHERE current_approval_amount > 0 AND isfinite(current_approval_amount) AND jobs_reported > 0
      AND term_months IS NOT NULL AND business_type IS NOT NULL
),
coded AS (
    SELECT *, (
        SELECT coalesce(list_sort(list(DISTINCT business_type)), []) FROM usable WHERE business_type != 'Corporation'
    ) AS levels
    FROM usable
)
SELECT loan_number, filename, ln(current_approval_amount) AS label,
       [1, ln(jobs_reported), term_months] || [(level = business_type)::DOUBLE FOR level IN levels] AS features
FROM coded
