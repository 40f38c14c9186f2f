-- The means of the relation "observed", rounded as decimals so that an exact tie goes up.
SELECT round(avg(COLUMNS(['trestbps', 'chol', 'thalch', 'oldpeak']))::DECIMAL(38, 10), 1)::DOUBLE FROM observed
