-- The percent of a group's frauds that are flagged.
100 * avg(flagged) FILTER (tx_fraud = 1)
