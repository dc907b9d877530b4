-- Truth counts per capture file and overall; y = 0 only for labels whose upper case is BENIGN.
WITH t AS (
    SELECT source_file, CASE WHEN upper(label) = 'BENIGN' THEN 0 ELSE 1 END AS y
    FROM flow_records
)
SELECT source_file,
       count(*)::BIGINT AS size,
       sum(1 - y)::BIGINT AS benign,
       sum(y)::BIGINT AS malicious,
       100.0 * sum(y) / count(*) AS pct_malicious
FROM t
GROUP BY ROLLUP (source_file)
