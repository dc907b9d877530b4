-- PASS when accuracy > 0.90 and fpr < 0.05, PARTIAL when one holds, else FAIL.
WITH valid AS (
    SELECT run_id, experiment_id, file_name, written_at, body
    FROM training_runs
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), parsed AS (
    SELECT run_id, experiment_id, file_name, written_at,
           json_extract_string(body, '$.name') AS name,
           json_extract_string(body, '$.fit_seconds')::DOUBLE AS fit_seconds,
           json_extract_string(body, '$.saved_at') AS saved_at,
           json_extract_string(body, '$.test_metrics.accuracy')::DOUBLE AS accuracy,
           json_extract_string(body, '$.test_metrics.precision')::DOUBLE AS precision,
           json_extract_string(body, '$.test_metrics.recall')::DOUBLE AS recall,
           json_extract_string(body, '$.test_metrics.f1')::DOUBLE AS f1,
           json_extract_string(body, '$.test_metrics.auc')::DOUBLE AS auc,
           json_extract_string(body, '$.test_metrics.tpr')::DOUBLE AS tpr,
           json_extract_string(body, '$.test_metrics.fpr')::DOUBLE AS fpr,
           json_extract_string(body, '$.test_metrics.confusion_matrix.tn')::BIGINT AS tn,
           json_extract_string(body, '$.test_metrics.confusion_matrix.fp')::BIGINT AS fp,
           json_extract_string(body, '$.test_metrics.confusion_matrix.fn')::BIGINT AS fn,
           json_extract_string(body, '$.test_metrics.confusion_matrix.tp')::BIGINT AS tp
    FROM valid
), latest AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (PARTITION BY experiment_id, name ORDER BY written_at DESC, run_id DESC) = 1
)
SELECT experiment_id, name,
       coalesce(accuracy > 0.90, false) AS accuracy_ok, coalesce(fpr < 0.05, false) AS fpr_ok,
       CASE WHEN coalesce(accuracy > 0.90, false) AND coalesce(fpr < 0.05, false) THEN 'PASS'
            WHEN coalesce(accuracy > 0.90, false) OR coalesce(fpr < 0.05, false) THEN 'PARTIAL'
            ELSE 'FAIL' END AS verdict
FROM latest
