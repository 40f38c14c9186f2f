SELECT unnest(['age', 'trestbps', 'chol', 'thalch', 'oldpeak']) AS variable
