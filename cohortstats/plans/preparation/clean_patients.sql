SELECT id, ${study_fields}, note FROM (${stratify_patients})
