SELECT exam_id, id, dataset, coalesce(health_region, 'unregistered') AS health_region, risk_score, risk_level, severity
FROM (${score_exams}) LEFT JOIN sites USING (dataset)
