-- Full ROC curve per model key: running (fp, tp) over distinct scores, collinear points dropped, (0, 0) first.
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
), h AS (
    SELECT model_name, model_version, p, sum(y)::DOUBLE AS pos, sum(1 - y)::DOUBLE AS neg
    FROM j GROUP BY model_name, model_version, p
), tot AS (
    SELECT model_name, model_version, sum(pos) AS tp_all, sum(neg) AS fp_all
    FROM h GROUP BY model_name, model_version
    HAVING sum(pos) > 0 AND sum(neg) > 0
), c AS (
    SELECT h.*,
           sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           lead(pos) OVER o AS next_pos, lead(neg) OVER o AS next_neg,
           row_number() OVER o AS rn
    FROM h
    WINDOW w AS (PARTITION BY model_name, model_version ORDER BY p DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           o AS (PARTITION BY model_name, model_version ORDER BY p DESC)
), kept AS (
    SELECT * FROM c
    WHERE rn = 1 OR next_pos IS NULL OR next_pos <> pos OR next_neg <> neg
)
SELECT model_name, model_version, 0 AS idx, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr FROM tot
UNION ALL
SELECT kept.model_name, kept.model_version,
       (row_number() OVER (PARTITION BY kept.model_name, kept.model_version ORDER BY p DESC))::INTEGER AS idx,
       fp / fp_all AS fpr, tp / tp_all AS tpr
FROM kept JOIN tot USING (model_name, model_version)
