SELECT * FROM @query(person_moves over repaired over merged)
