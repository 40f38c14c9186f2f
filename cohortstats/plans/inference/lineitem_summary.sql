SELECT
    variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min, max(x) AS max,
    round(${pearson}, 4) AS correlation
FROM (${lineitem_amounts})
GROUP BY variable
