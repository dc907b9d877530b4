-- The lowest score of each model key at which under 5% of benign flows are flagged.
WITH s AS (
    SELECT DISTINCT model_name, model_version, flow_id, score
    FROM flow_scores
    WHERE score IS NOT NULL
), ext AS (
    SELECT model_name, model_version, min(score) AS lo, max(score) AS hi
    FROM s GROUP BY model_name, model_version
), scored AS (
    SELECT model_name, model_version,
           CASE WHEN model_name = 'svm_rbf' THEN (score - lo) / (hi - lo + 1e-9) ELSE score END AS p,
           CASE WHEN upper(label) = 'BENIGN' THEN 0 ELSE 1 END AS y
    FROM s JOIN ext USING (model_name, model_version) JOIN flow_records USING (flow_id)
), totals AS (
    SELECT model_name, model_version, count(*) AS n, sum(y) AS pos, sum(1 - y) AS neg,
           sum(CASE WHEN p >= 0.5 AND NOT isnan(p) THEN y ELSE 0 END) AS found
    FROM scored GROUP BY model_name, model_version
), steps AS (
    SELECT model_name, model_version, p, sum(y) OVER w AS tp, sum(1 - y) OVER w AS fp
    FROM scored
    WINDOW w AS (PARTITION BY model_name, model_version ORDER BY p DESC)
), best AS (
    SELECT model_name, model_version, min(p) AS threshold, max(tp) AS tp, max(fp) AS fp
    FROM steps JOIN totals USING (model_name, model_version)
    WHERE coalesce(fp / nullif(neg, 0), 0) < 0.05
    GROUP BY model_name, model_version
), cells AS (
    SELECT model_name, model_version, n, pos, neg, found, threshold,
           coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp
    FROM totals LEFT JOIN best USING (model_name, model_version)
)
SELECT model_name, model_version, n, threshold, (neg - fp)::BIGINT AS tn, fp::BIGINT AS fp,
       (pos - tp)::BIGINT AS fn, tp::BIGINT AS tp, coalesce(fp / nullif(neg, 0), 0) AS fpr,
       coalesce(tp / nullif(pos, 0), 0) AS recall, (neg - fp + tp) / n AS accuracy,
       coalesce(found / nullif(pos, 0), 0) AS recall_default,
       coalesce(fp / nullif(neg, 0), 0) < 0.05 AND (neg - fp + tp) / n > 0.90 AS meets_gate
FROM cells
