WITH codes AS (
    SELECT county_fips, count(*) AS row_count,
           lpad(county_fips[:2] || county_fips[-3:], 5, '0') AS spliced,
           lpad(nullif(regexp_extract(county_fips, '^([0-9]{1,5})(\.0)?$', 1), ''), 5, '0') AS padded
    FROM election_results
    WHERE county_fips IS NOT NULL
    GROUP BY county_fips
)
SELECT *, CASE WHEN spliced = padded THEN 'same'
               WHEN spliced IN (SELECT printf('%02d%03d', state, county) FROM census_estimates) THEN 'wrong_county'
               ELSE 'lost' END AS outcome
FROM codes
