SELECT score AS data_quality_score, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM bills
GROUP BY score
