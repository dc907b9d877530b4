-- Flows whose label the latest version of all five models contradicts.
WITH s AS (
    SELECT DISTINCT model_name, model_version, flow_id, score
    FROM flow_scores
    WHERE score IS NOT NULL
), ext AS (
    SELECT model_name, model_version, min(score) AS lo, max(score) AS hi
    FROM s GROUP BY model_name, model_version
), latest AS (
    SELECT flow_id, model_name,
           arg_max(CASE WHEN model_name = 'svm_rbf' THEN (score - lo) / (hi - lo + 1e-9) ELSE score END,
                   model_version) AS p
    FROM s JOIN ext USING (model_name, model_version)
    WHERE model_name IN ('random_forest', 'mlp', 'naive_bayes', 'knn', 'svm_rbf')
    GROUP BY flow_id, model_name
), judged AS (
    SELECT flow_id, count(*) AS models, count(*) FILTER (p >= 0.5 AND NOT isnan(p)) AS flagged, avg(p) AS mean_p
    FROM latest GROUP BY flow_id
), labelled AS (
    SELECT flow_id, source_file, line_no, label AS label_raw,
           CASE WHEN upper(label) = 'BENIGN' THEN 0 ELSE 1 END AS y
    FROM flow_records
)
SELECT flow_id, source_file, line_no, label_raw, y,
       CASE WHEN flagged = 5 THEN 'Malicious' ELSE 'Benign' END AS predicted, mean_p
FROM judged JOIN labelled USING (flow_id)
WHERE models = 5 AND ((flagged = 5 AND y = 0) OR (flagged = 0 AND y = 1))
