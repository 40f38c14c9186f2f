-- One row per record and measurement after filling, nulls included.
FROM (${stratify_patients}) UNPIVOT INCLUDE NULLS (value FOR variable IN (age, trestbps, chol, thalch, oldpeak))
