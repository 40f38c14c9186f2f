-- The rows of the relation "raw", parsed and trimmed, with their outcome and age band.
WITH numbers AS (
    SELECT
        COLUMNS(* EXCLUDE (age, trestbps, chol, thalch, oldpeak, ca, num)),
        [
            IF(regexp_full_match(text, ${decimal_pattern}) AND isfinite(TRY_CAST(text AS DOUBLE)),
               TRY_CAST(text AS DOUBLE), NULL)
            FOR text IN [age::TEXT, trestbps::TEXT, chol::TEXT, thalch::TEXT, oldpeak::TEXT, ca::TEXT, num::TEXT]
        ] AS parsed
    FROM raw
), typed AS (
    SELECT
        * EXCLUDE (parsed) REPLACE (
            trim(sex, ' ') AS sex, trim(dataset, ' ') AS dataset, trim(cp, ' ') AS cp,
            trim(restecg, ' ') AS restecg, trim(slope, ' ') AS slope, trim(thal, ' ') AS thal,
            CASE lower(fbs) WHEN 'true' THEN true WHEN 'false' THEN false END AS fbs,
            CASE lower(exang) WHEN 'true' THEN true WHEN 'false' THEN false END AS exang
        ),
        parsed[1] AS age, nullif(parsed[2], 0) AS trestbps, nullif(parsed[3], 0) AS chol,
        nullif(parsed[4], 0) AS thalch, parsed[5] AS oldpeak, parsed[6] AS ca, parsed[7] AS num
    FROM numbers
)
SELECT
    *,
    IF(num > 0, 1, 0) AS has_heart_disease,
    CASE WHEN age < 40 THEN 'Under 40' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59'
         WHEN age < 70 THEN '60-69' ELSE '70+' END AS age_group
FROM typed
