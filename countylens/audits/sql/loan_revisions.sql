WITH versions AS (
    SELECT DISTINCT ON (loan_number, filename) loan_number, filename, loaded_at, loan_status, project_county_name,
           if(isfinite(current_approval_amount), current_approval_amount, NULL) AS amount
    FROM loans
    ORDER BY loaded_at DESC, amount DESC NULLS LAST, loan_status DESC NULLS LAST, project_county_name DESC NULLS LAST
)
SELECT loan_number, filename, lag(filename) OVER history AS previous_filename,
       lag(amount) OVER history AS old_amount, amount AS new_amount,
       lag(loan_status) OVER history AS old_status, loan_status AS new_status,
       lag(project_county_name) OVER history AS old_county, project_county_name AS new_county
FROM versions
WINDOW history AS (PARTITION BY loan_number ORDER BY loaded_at, filename)
QUALIFY previous_filename IS NOT NULL
    AND (old_amount, old_status, old_county) IS DISTINCT FROM (new_amount, new_status, new_county)
