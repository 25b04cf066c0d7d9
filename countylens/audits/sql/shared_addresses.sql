SELECT borrower_zip[:5] AS zip5,
       nullif(upper(regexp_replace(borrower_address, '[^A-Za-z0-9]', '', 'g')), '') AS address_key,
       count(DISTINCT nullif(upper(regexp_replace(borrower_name, '[^A-Za-z0-9]', '', 'g')), '')) AS borrowers,
       count(DISTINCT loan_number) AS loan_count,
       count(DISTINCT originating_lender_id) AS lenders,
       min(date_approved) AS first_approved,
       max(date_approved) AS last_approved
FROM loans
GROUP BY zip5, address_key
HAVING borrowers >= 3 AND zip5 IS NOT NULL AND address_key IS NOT NULL
