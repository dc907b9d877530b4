-- Mean of the latest-version forest and perceptron probabilities per labelled flow.
WITH s AS (
    SELECT DISTINCT model_name, model_version, flow_id, score
    FROM flow_scores WHERE score IS NOT NULL
), latest AS (
    SELECT flow_id, model_name, arg_max(score, model_version) AS p
    FROM s WHERE model_name IN ('random_forest', 'mlp')
    GROUP BY flow_id, model_name
), v AS (
    SELECT flow_id,
           max(CASE WHEN model_name = 'random_forest' THEN p END) AS rf,
           max(CASE WHEN model_name = 'mlp' THEN p END) AS mlp
    FROM latest GROUP BY flow_id
)
SELECT v.flow_id, (rf + mlp) / 2 AS p,
       CASE WHEN (rf + mlp) / 2 >= 0.5 THEN 'Malicious' ELSE 'Benign' END AS predicted
FROM v JOIN flow_records f USING (flow_id)
WHERE rf IS NOT NULL AND mlp IS NOT NULL
