-- Alert volume per model key, capture file and destination port.
WITH s AS (
    SELECT DISTINCT model_name, model_version, flow_id, score
    FROM flow_scores
    WHERE score IS NOT NULL
), ext AS (
    SELECT model_name, model_version, min(score) AS lo, max(score) AS hi
    FROM s GROUP BY model_name, model_version
), scored AS (
    SELECT s.model_name, s.model_version, s.flow_id,
           CASE WHEN s.model_name = 'svm_rbf' THEN (s.score - ext.lo) / (ext.hi - ext.lo + 1e-9)
                ELSE s.score END AS p
    FROM s JOIN ext USING (model_name, model_version)
), j AS (
    SELECT scored.*, f.label, f.source_file, f.destination_port,
           CASE WHEN upper(f.label) = 'BENIGN' THEN 0 ELSE 1 END AS y,
           CASE WHEN scored.p >= 0.5 THEN 1 ELSE 0 END AS flag
    FROM scored JOIN flow_records f USING (flow_id)
)
SELECT model_name, model_version, source_file, destination_port,
       count(*)::BIGINT AS n, sum(flag)::BIGINT AS alerts,
       sum(flag)::DOUBLE / count(*) AS alert_rate, sum(y)::BIGINT AS true_attacks
FROM j
GROUP BY model_name, model_version, source_file, destination_port
