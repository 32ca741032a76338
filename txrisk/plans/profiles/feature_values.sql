-- One row for each stored row and feature, whose value is null unless it is finite.
SELECT *, CASE WHEN isfinite(features[place]) THEN features[place] END AS value
FROM (SELECT *, generate_subscripts(features, 1) AS place FROM {{stored_features}})
JOIN {{feature_names}} USING (place)
