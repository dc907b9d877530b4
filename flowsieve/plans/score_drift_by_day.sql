-- Daily flagged share and mean probability per model key (labelled flows, first day a score was logged).
WITH s AS (
    SELECT model_name, model_version, flow_id, score, min(CAST(scored_at AT TIME ZONE 'UTC' AS DATE)) AS day
    FROM flow_scores WHERE score IS NOT NULL
    GROUP BY model_name, model_version, flow_id, score
), ext AS (
    SELECT model_name, model_version, min(score) AS lo, max(score) AS hi
    FROM s GROUP BY model_name, model_version
), j AS (
    SELECT s.model_name, s.model_version, s.day,
           CASE WHEN s.model_name = 'svm_rbf' THEN (s.score - ext.lo) / (ext.hi - ext.lo + 1e-9)
                ELSE s.score END AS p
    FROM s JOIN ext USING (model_name, model_version) JOIN flow_records f USING (flow_id)
)
SELECT model_name, model_version, day, count(*)::BIGINT AS n,
       sum(CASE WHEN p >= 0.5 THEN 1 ELSE 0 END)::BIGINT AS flagged,
       sum(CASE WHEN p >= 0.5 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS flag_rate,
       avg(p) AS mean_p
FROM j
GROUP BY model_name, model_version, day
