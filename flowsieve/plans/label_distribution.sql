-- Flows per raw label, ranked by count descending, then label ascending, null last.
SELECT label AS label_raw,
       count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, label ASC NULLS LAST))::INTEGER AS rank
FROM flow_records
GROUP BY label
