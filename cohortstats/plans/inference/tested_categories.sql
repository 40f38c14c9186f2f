-- One row per record and tested category: its value as "a", and the outcome as "b".
SELECT dataset, variable, a, has_heart_disease AS b
FROM (UNPIVOT (${stratify_patients}) ON sex, cp, restecg, slope, thal INTO NAME variable VALUE a)
