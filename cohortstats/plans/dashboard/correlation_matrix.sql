PIVOT (SELECT variable, other, round(r, 4) AS r FROM (${zero_filled_correlations}))
ON other IN ('age', 'trestbps', 'chol', 'thalch', 'oldpeak', 'has_heart_disease')
USING max(r)
