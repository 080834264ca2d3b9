SELECT * FROM @query(field_merged_cohort over persons over repaired)
