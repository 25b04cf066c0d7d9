SELECT DISTINCT ON (loan_number) loan_number, filename, loan_status, current_approval_amount, forgiveness_amount
FROM loans
ORDER BY loaded_at DESC, filename DESC, current_approval_amount DESC NULLS LAST,
         forgiveness_amount DESC NULLS LAST, loan_status DESC NULLS LAST
