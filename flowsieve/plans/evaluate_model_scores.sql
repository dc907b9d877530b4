-- Confusion cells, rates and exact ROC AUC (ties half) per model key.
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
), cells AS (
    SELECT model_name, model_version, count(*)::BIGINT AS n,
           sum(CASE WHEN y = 0 AND flag = 0 THEN 1 ELSE 0 END)::BIGINT AS tn,
           sum(CASE WHEN y = 0 AND flag = 1 THEN 1 ELSE 0 END)::BIGINT AS fp,
           sum(CASE WHEN y = 1 AND flag = 0 THEN 1 ELSE 0 END)::BIGINT AS fn,
           sum(CASE WHEN y = 1 AND flag = 1 THEN 1 ELSE 0 END)::BIGINT AS tp
    FROM j GROUP BY model_name, model_version
), h AS (
    SELECT model_name, model_version, p, sum(y)::DOUBLE AS pos, sum(1 - y)::DOUBLE AS neg
    FROM j GROUP BY model_name, model_version, p
), c AS (
    SELECT *, sum(pos) OVER (PARTITION BY model_name, model_version ORDER BY p DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos
    FROM h
), auc AS (
    SELECT model_name, model_version,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
    FROM c GROUP BY model_name, model_version
)
SELECT model_name, model_version, n, tn, fp, fn, tp,
       CASE WHEN n > 0 THEN (tp + tn)::DOUBLE / n ELSE 0 END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS tpr,
       CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) ELSE 0 END AS fpr,
       auc
FROM cells JOIN auc USING (model_name, model_version)
