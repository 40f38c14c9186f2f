SELECT variable, category, count(*) AS count, round(100 * count(*) / (SELECT count(*) FROM patients), 2) AS percentage
FROM (${clean_patients}) UNPIVOT INCLUDE NULLS (category FOR variable IN (sex, dataset, cp, restecg, slope, thal))
GROUP BY variable, category
