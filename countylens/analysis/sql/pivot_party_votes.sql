WITH cells AS (
    SELECT year, county_fips,
           unnest((SELECT list(DISTINCT party) FILTER (party IS NOT NULL) FROM election_results)) AS party,
           NULL AS candidatevotes
    FROM (SELECT DISTINCT year, county_fips FROM election_results)
    UNION ALL
    SELECT year, county_fips, party, candidatevotes FROM election_results WHERE party IS NOT NULL
)
SELECT year, county_fips, party, sum(candidatevotes)::BIGINT AS votes FROM cells GROUP BY 1, 2, 3
