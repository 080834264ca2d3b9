SELECT * EXCLUDE (ipp) FROM @query(latest_opt_out)
