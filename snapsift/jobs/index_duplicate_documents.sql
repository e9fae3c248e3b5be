-- Works stored more than once in append-only raw indexes.
SELECT index_name, json_extract_string(body, '$.id') AS work_id, count(*) AS n_docs,
       min(indexed_at) AS first_indexed_at, max(indexed_at) AS last_indexed_at
FROM indexed_docs
WHERE starts_with(index_name, 'raw_') AND json_extract_string(body, '$.id') IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
