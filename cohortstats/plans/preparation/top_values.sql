SELECT
    variable,
    row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value NULLS FIRST)::INT AS rank,
    value,
    count(*) AS count
FROM patients UNPIVOT INCLUDE NULLS (value FOR variable IN (sex, dataset, cp, restecg, slope, thal))
GROUP BY variable, value
QUALIFY rank <= 10
