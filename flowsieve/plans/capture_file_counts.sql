-- Flows per capture file plus a total row (source_file null).
SELECT source_file, count(*)::BIGINT AS n
FROM flow_records
GROUP BY ROLLUP (source_file)
