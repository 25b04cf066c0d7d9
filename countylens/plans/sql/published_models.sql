SELECT 'county_bridge' AS model, 'bronze' AS layer, 'table' AS kind, count(*) AS row_count FROM ${county_bridge}
UNION ALL SELECT 'county_loan_totals', 'silver', 'table', count(*) FROM ${county_loan_totals}
UNION ALL SELECT 'county_demographics', 'silver', 'table', count(*) FROM ${county_demographics}
UNION ALL SELECT 'county_wages', 'silver', 'table', count(*) FROM ${county_wages}
UNION ALL SELECT 'county_votes', 'silver', 'table', count(*) FROM ${county_votes}
UNION ALL SELECT 'county_urbanicity', 'silver', 'table', count(*) FROM ${county_urbanicity}
UNION ALL SELECT 'county_features', 'gold', 'view', count(*) FROM ${county_features}
