-- The ROC area of a group's yes/no decisions.
(1 + avg(flagged) FILTER (tx_fraud = 1) - avg(flagged) FILTER (tx_fraud = 0)) / 2
