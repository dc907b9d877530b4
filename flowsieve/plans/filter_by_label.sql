-- Flows whose raw label contains a match of the Web Attack XSS pattern.
SELECT flow_id, label AS label_raw
FROM flow_records
WHERE regexp_matches(label, '^Web Attack.*XSS$')
