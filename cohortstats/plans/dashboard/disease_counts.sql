count(*) AS total_count, count(*) FILTER (has_heart_disease = 1) AS disease_count
