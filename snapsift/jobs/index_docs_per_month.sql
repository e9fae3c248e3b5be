-- Documents per index and UTC calendar month.
SELECT index_name, CAST(date_trunc('month', timezone('UTC', indexed_at)) AS DATE) AS month,
       count(*) AS n_docs, count(DISTINCT json_extract_string(body, '$.id')) AS n_distinct_body_ids
FROM indexed_docs GROUP BY 1, 2
