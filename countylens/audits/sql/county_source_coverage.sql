WITH counts AS (
    SELECT area_fips, count(*) AS bridge_rows FROM ${county_bridge} GROUP BY 1
    UNION ALL BY NAME SELECT area_fips, count(*) AS census_rows FROM ${county_demographics} GROUP BY 1
    UNION ALL BY NAME SELECT area_fips, count(*) AS wage_rows FROM ${county_wages} GROUP BY 1
    UNION ALL BY NAME SELECT area_fips, count(*) AS vote_rows FROM ${county_votes} GROUP BY 1
    UNION ALL BY NAME SELECT area_fips, count(*) AS urbanicity_rows FROM ${county_urbanicity} GROUP BY 1
),
codes AS (
    SELECT area_fips, coalesce(max(COLUMNS('.*_rows')), 0) AS '\0'
    FROM counts
    WHERE area_fips IS NOT NULL
    GROUP BY area_fips
)
SELECT area_fips, area_title, codes.* EXCLUDE (area_fips),
       bridge_rows * census_rows * wage_rows * vote_rows * urbanicity_rows AS feature_rows
FROM codes
LEFT JOIN area_titles USING (area_fips)
