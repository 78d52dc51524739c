SELECT dimension, label, count(*) AS encounters,
    round((100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension))::DECIMAL(30, 10), 1)::DOUBLE AS share_pct
FROM (
    SELECT 'severity' AS dimension, apr_severity_of_illness_description AS label FROM bills
    UNION ALL
    SELECT 'mortality_risk', apr_risk_of_mortality FROM bills
)
GROUP BY dimension, label
