WITH checked AS (
    SELECT if(isfinite(current_approval_amount), current_approval_amount, 0) AS dollars,
           dollars <= 0 AS bad_amount,
           stusab IS NULL AS unknown_state,
           coalesce(project_county_name, '') SIMILAR TO ' *' AS no_county,
           coalesce(jobs_reported, 0) <= 0 AS bad_jobs,
           coalesce(naics_code, '') NOT SIMILAR TO '[0-9]{6}' AS bad_industry,
           date_approved IS NULL OR coalesce(forgiveness_date < date_approved, false) AS bad_dates,
           count(*) OVER (PARTITION BY loan_number, filename) > 1 AS repeated_key,
           bad_amount OR unknown_state OR no_county OR bad_jobs OR bad_industry OR bad_dates OR repeated_key AS "any"
    FROM loans
    LEFT JOIN state_crosswalk ON stusab = project_state
),
failures AS (SELECT * FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (dollars)))) WHERE broken)
SELECT rule, count(broken) AS failed, failed / (SELECT nullif(count(*), 0) FROM loans) AS failed_share,
       coalesce(sum(dollars), 0) AS amount
FROM unnest(['bad_amount', 'unknown_state', 'no_county', 'bad_jobs', 'bad_industry', 'bad_dates', 'repeated_key', 'any'])
    AS rules (rule)
LEFT JOIN failures USING (rule)
GROUP BY rule
