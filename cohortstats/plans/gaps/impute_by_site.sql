WITH filled AS (
    SELECT
        id, dataset, sex,
        coalesce(
            COLUMNS('^(trestbps|chol|thalch|oldpeak)$'),
            IF(count(COLUMNS('^(trestbps|chol|thalch|oldpeak)$')) OVER peers >= 5,
               median(COLUMNS('^(trestbps|chol|thalch|oldpeak)$')) OVER peers,
               median(COLUMNS('^(trestbps|chol|thalch|oldpeak)$')) OVER ())
        ) AS '\1',
        list_count([observed.trestbps, observed.chol, observed.thalch, observed.oldpeak]) AS known
    FROM (${observed_patients}) AS observed
    WINDOW peers AS (PARTITION BY dataset, sex)
)
SELECT * EXCLUDE (known), (list_count([trestbps, chol, thalch, oldpeak]) - known)::INT AS filled_count FROM filled
