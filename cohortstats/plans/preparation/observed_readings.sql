-- One row per record and measurement that was observed.
UNPIVOT (${observed_patients}) ON age, trestbps, chol, thalch, oldpeak INTO NAME variable VALUE value
