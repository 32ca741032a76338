SELECT (SELECT count(*) FROM scoring_messages) AS n_messages,
       count(*) AS n_scored,
       count(*) FILTER (prediction = 1) AS n_predicted_fraud
FROM {{scored_messages}}
