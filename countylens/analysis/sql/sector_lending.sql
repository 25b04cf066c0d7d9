WITH cells AS (
    SELECT mix.area_fips, sector, wages, count(loan_number) AS row_count, coalesce(sum(amount), 0) AS amount
    FROM ${county_industry_mix} AS mix
    LEFT JOIN (SELECT * FROM ${located_loans} WHERE naics_code[:2] SIMILAR TO '[0-9]{2}') AS lent
        ON lent.area_fips = mix.area_fips AND naics_code[:2] BETWEEN sector[:2] AND sector[-2:]
    GROUP BY 1, 2, 3
)
SELECT coalesce(state_code, 'ALL') AS state_code, coalesce(sector, 'ALL') AS sector,
       sum(row_count)::BIGINT AS row_count,
       sum(amount) AS amount, sum(wages)::BIGINT AS wages, sum(amount) / sum(wages) AS wage_adjusted_amount
FROM (SELECT area_fips[:2] AS state_code, * FROM cells) AS coded
GROUP BY CUBE (coded.state_code, coded.sector)
HAVING count(*) > 0
