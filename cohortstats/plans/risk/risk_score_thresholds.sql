WITH scores AS (SELECT risk_score, has_heart_disease, count(*) AS rows FROM (${stratify_patients}) GROUP BY ALL),
area AS (
    SELECT sum(ill.rows * well.rows * (1 + sign(ill.risk_score - well.risk_score)) / 2) / sum(ill.rows * well.rows)
    FROM scores AS ill JOIN scores AS well ON ill.has_heart_disease > well.has_heart_disease
)
SELECT
    threshold::INT AS threshold,
    coalesce(sum(rows) FILTER (risk_score >= threshold AND has_heart_disease = 1), 0)::BIGINT AS true_pos,
    coalesce(sum(rows) FILTER (risk_score >= threshold AND has_heart_disease = 0), 0)::BIGINT AS false_pos,
    coalesce(sum(rows) FILTER (risk_score < threshold AND has_heart_disease = 1), 0)::BIGINT AS false_neg,
    coalesce(sum(rows) FILTER (risk_score < threshold AND has_heart_disease = 0), 0)::BIGINT AS true_neg,
    true_pos / nullif(true_pos + false_neg, 0) AS sensitivity,
    true_neg / nullif(true_neg + false_pos, 0) AS specificity,
    true_pos / nullif(true_pos + false_pos, 0) AS ppv,
    (FROM area) AS auc
FROM range(11) AS thresholds(threshold) LEFT JOIN scores ON true
GROUP BY threshold
