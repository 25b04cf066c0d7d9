WITH cells AS (
    SELECT lpad(area_fips, 5, '0') AS area_fips, industry_code AS sector, sum(total_annual_wages)::BIGINT AS wages
    FROM annual_wages
    WHERE year = 2019 AND own_code = 5 AND total_annual_wages > 0
      AND industry_code SIMILAR TO '[0-9]{2}(-[0-9]{2})?' AND industry_code != '10'
    GROUP BY 1, 2
)
SELECT *, wages / sum(wages) OVER (PARTITION BY area_fips) AS share,
       share / (sum(wages) OVER (PARTITION BY sector) / sum(wages) OVER ()) AS location_quotient
FROM cells
WHERE area_fips IN (SELECT printf('%02d%03d', state, county) FROM census_estimates)
