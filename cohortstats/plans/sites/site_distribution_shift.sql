-- Compares the two distributions at every value that occurs anywhere.
WITH counts AS (SELECT dataset, variable, value, count(*) AS rows FROM (${observed_readings}) GROUP BY ALL),
everyone AS (SELECT variable, value, sum(rows) AS all_rows FROM counts GROUP BY ALL),
grid AS (
    SELECT site.dataset, site.variable, everyone.value, coalesce(rows, 0) AS own, all_rows - own AS rest
    FROM (SELECT DISTINCT dataset, variable FROM counts) AS site
    JOIN everyone ON everyone.variable = site.variable
    LEFT JOIN counts
        ON counts.dataset IS NOT DISTINCT FROM site.dataset
        AND counts.variable = site.variable
        AND counts.value = everyone.value
), gaps AS (
    SELECT
        dataset, variable, sum(own) OVER whole::BIGINT AS n_site, sum(rest) OVER whole::BIGINT AS n_rest,
        abs(sum(own) OVER so_far / n_site - sum(rest) OVER so_far / n_rest) AS gap
    FROM grid
    WINDOW whole AS (PARTITION BY dataset, variable), so_far AS (PARTITION BY dataset, variable ORDER BY value)
)
SELECT dataset, variable, n_site, n_rest, max(gap) AS ks_distance FROM gaps WHERE n_rest > 0 GROUP BY ALL
