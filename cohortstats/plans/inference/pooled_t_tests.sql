-- Student's test per part and variable of the relation "samples" (part, variable, has_heart_disease, value).
WITH cohorts AS (
    SELECT part, variable, IF(has_heart_disease = 0, value, NULL) AS x0, IF(has_heart_disease = 1, value, NULL) AS x1
    FROM samples
), sums AS (
    SELECT
        part, variable, count(x0) AS n0, count(x1) AS n1, avg(x0) AS mean0, avg(x1) AS mean1,
        IF(min(x0) < max(x0) OR min(x1) < max(x1), count(x0) * var_pop(x0) + count(x1) * var_pop(x1), NULL) AS squares
    FROM cohorts
    GROUP BY part, variable
), statistics AS (
    SELECT *, 1 AS d1, n0 + n1 - 2 AS d2, (mean0 - mean1) / sqrt(squares / d2 * (1 / n0 + 1 / n1)) AS t, t * t AS f
    FROM sums
)
SELECT *, ${f_tail} AS p FROM statistics
