WITH reaching AS (
    SELECT DISTINCT state_name, project_county_name, true AS reaches
    FROM ${county_bridge}
    SEMI JOIN ${coded_county_features} USING (area_fips)
),
judged AS (
    SELECT CASE WHEN state_name IS NULL THEN 'unknown_state'
                WHEN project_county_name IS NULL THEN 'no_county'
                WHEN project_state IN ('PR', 'MP', 'AE', 'VI', 'AS', 'GU') THEN 'territory'
                WHEN area_fips IS NULL THEN 'unmatched_name'
                WHEN reaches IS NULL THEN 'missing_source'
                ELSE 'in_features' END AS outcome,
           loan_number, amount
    FROM ${located_loans}
    LEFT JOIN reaching USING (state_name, project_county_name)
)
SELECT outcome, count(loan_number) AS row_count, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(amount), 0) / nullif(sum(sum(amount)) OVER (), 0) AS amount_share
FROM unnest(['unknown_state', 'no_county', 'territory', 'unmatched_name', 'missing_source', 'in_features'])
    AS outcomes (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
