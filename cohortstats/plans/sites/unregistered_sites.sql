SELECT
    dataset, ${disease_counts},
    (SELECT min(sites.dataset) FROM sites WHERE lower(sites.dataset) = lower(records.dataset)) AS registered_name
FROM (${observed_patients}) AS records ANTI JOIN sites USING (dataset)
GROUP BY dataset
