SELECT
    id, nullif(dataset, '') AS dataset, nullif(cp, '') AS cp, nullif(restecg, '') AS restecg, chol, risk_score,
    severity, nullif(note, '') AS note
FROM (${stratify_patients})
