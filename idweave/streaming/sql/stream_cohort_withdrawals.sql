WITH
released AS MATERIALIZED (SELECT * FROM @query(research_cohort_reconciled)),
now_excluded AS MATERIALIZED (
    SELECT * FROM @query(excluded_ids over persons over repaired over merged)
)
SELECT * FROM now_excluded SEMI JOIN released USING (ipp_canonique)
