WITH records AS (
    SELECT ['sex', 'dataset', 'cp', 'restecg', 'slope', 'thal'] AS names, [sex, dataset, cp, restecg, slope, thal] AS v
    FROM (${clean_patients})
), pairs AS (
    SELECT names[i] AS part, names[j] AS variable, v[i] AS a, v[j] AS b
    FROM records, generate_series(1, 6) AS firsts(i), generate_series(1, 6) AS seconds(j)
    WHERE i < j
)
SELECT
    part AS variable_a, variable AS variable_b, n, dof AS degrees_of_freedom,
    round(chi2, 4) AS chi2_statistic, round(v, 4) AS cramers_v
FROM (${independence_tests})
