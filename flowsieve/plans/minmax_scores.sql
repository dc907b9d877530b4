-- Scores rescaled by each model key's min and max (orphan flows kept).
WITH s AS (
    SELECT DISTINCT model_name, model_version, flow_id, score
    FROM flow_scores WHERE score IS NOT NULL
), ext AS (
    SELECT model_name, model_version, min(score) AS lo, max(score) AS hi
    FROM s GROUP BY model_name, model_version
)
SELECT s.model_name, s.model_version, s.flow_id, s.score,
       (s.score - ext.lo) / (ext.hi - ext.lo + 1e-9) AS p_scaled
FROM s JOIN ext USING (model_name, model_version)
