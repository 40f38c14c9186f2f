SELECT
    variable,
    round(r, 4) AS correlation,
    round(abs(r), 4) AS abs_correlation,
    CASE WHEN abs(r) >= 0.5 THEN 'Strong' WHEN abs(r) >= 0.3 THEN 'Moderate' WHEN abs(r) >= 0.1 THEN 'Weak'
         ELSE 'Very Weak' END AS strength,
    IF(r > 0, 'Positive', 'Negative') AS direction
FROM (${zero_filled_correlations})
WHERE other = 'has_heart_disease' AND variable <> other
