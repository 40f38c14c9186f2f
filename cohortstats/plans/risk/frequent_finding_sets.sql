WITH records AS (${stratify_patients}),
sets AS (
    SELECT
        [
            'age_group=' || age_group, 'cp=' || cp, 'exang=' || exang, 'fbs=' || fbs, 'restecg=' || restecg,
            'sex=' || sex, 'slope=' || slope, 'thal=' || thal
        ] AS items,
        8 - bit_count(grouping(age_group, cp, exang, fbs, restecg, sex, slope, thal))::INT AS set_size,
        ${disease_counts}
    FROM records
    GROUP BY CUBE (age_group, cp, exang, fbs, restecg, sex, slope, thal)
)
SELECT
    array_to_string(items, '; ') AS findings, set_size, total_count AS row_count, disease_count,
    disease_count / total_count / (SELECT nullif(avg(has_heart_disease), 0) FROM records) AS lift
FROM sets
WHERE set_size > 0 AND set_size = list_count(items) AND 100 * total_count >= (SELECT count(*) FROM records)
