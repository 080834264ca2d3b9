SELECT * FROM @query(field_merged_resources over persons over repaired)
