WITH cells AS MATERIALIZED (
    SELECT row_id, name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT row_number() OVER () AS row_id, * FROM ${county_features})
    UNPIVOT INCLUDE NULLS (value FOR name IN (yoy_job_change_pct, wage_adjusted_loan_amount, COLUMNS('_share$')))
)
SELECT x.name AS a, y.name AS b, count(x.value + y.value) AS n, nullif(corr(x.value, y.value), 'NaN') AS r
FROM cells AS x
JOIN cells AS y USING (row_id)
GROUP BY 1, 2
