-- The feature table with zoneless UTC times, its features as one list, and its periods.
SELECT *,
       {{feature_list}} AS features,
       len([x FOR x IN features IF isfinite(x)]) = 15 AS scorable,
       scorable AND tx_fraud IN (0, 1) AS usable,
       ts BETWEEN TIMESTAMP '2022-10-05' AND TIMESTAMP '2022-11-04' AS in_train,
       ts BETWEEN TIMESTAMP '2022-11-05' AND TIMESTAMP '2022-12-04' AS in_test,
       ts BETWEEN TIMESTAMP '2022-11-26' AND TIMESTAMP '2022-12-03' AS in_validation
FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM feature_rows)
