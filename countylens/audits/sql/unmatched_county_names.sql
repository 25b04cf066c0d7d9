WITH unmatched AS (
    SELECT project_state, state_name, project_county_name, match_key, count(*) AS row_count,
           sum(current_approval_amount) FILTER (isfinite(current_approval_amount)) AS amount
    FROM loans
    JOIN ${reported_county_keys} USING (project_state, project_county_name)
    ANTI JOIN ${county_bridge} USING (state_name, project_county_name)
    GROUP BY 1, 2, 3, 4
),
-- DuckDB's levenshtein counts bytes, so each pair's characters are first renamed to single bytes.
pairs AS (
    SELECT unmatched.*, ctyname, official.match_key AS official_key,
           array_to_string(list_distinct(string_split(unmatched.match_key || official.match_key, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM unmatched
    LEFT JOIN ${official_county_keys} AS official USING (state_name)
)
SELECT DISTINCT ON (project_state, project_county_name)
       project_state, project_county_name, match_key, row_count, amount, ctyname AS suggestion,
       levenshtein(translate(match_key, letters, bytes), translate(official_key, letters, bytes))::INT AS distance
FROM pairs
ORDER BY distance, suggestion
