WITH tested AS (SELECT *, unnest([1, 10, 50]) AS budget_per_mille FROM {{tested_versions}}),
costed AS (
    SELECT *,
           1000 * sum(1 - tx_fraud) OVER (budget ORDER BY margin DESC)
               <= budget_per_mille * sum(1 - tx_fraud) OVER budget AS affordable
    FROM tested
    WINDOW budget AS (PARTITION BY model_version, budget_per_mille)
),
cuts AS (
    SELECT model_version, budget_per_mille, min(margin) FILTER (affordable) AS cut_margin
    FROM costed GROUP BY ALL
)
SELECT model_version, budget_per_mille, cut_margin,
       count(*) FILTER (margin >= cut_margin AND tx_fraud = 1) AS true_positives,
       count(*) FILTER (margin >= cut_margin AND tx_fraud = 0) AS false_positives,
       100 * true_positives / nullif(count(*) FILTER (tx_fraud = 1), 0) AS recall_pct
FROM cuts JOIN tested USING (model_version, budget_per_mille)
GROUP BY model_version, budget_per_mille, cut_margin
