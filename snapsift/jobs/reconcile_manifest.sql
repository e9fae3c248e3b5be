-- Status of every listed or delivered snapshot part.
WITH delivered AS (
  SELECT 'works/' || folder || '/' || part_name AS part_path, count(*) AS actual_count
  FROM work_lines GROUP BY 1
  UNION ALL
  SELECT entity || '/' || folder || '/' || part_name, count(*) FROM entity_lines GROUP BY 1
), listed AS (
  SELECT CASE WHEN starts_with(url, 's3://example-snapshot-bucket/data/')
              THEN substr(url, length('s3://example-snapshot-bucket/data/') + 1) ELSE url END AS part_path,
         record_count AS listed_count
  FROM snapshot_manifest
)
SELECT coalesce(l.part_path, d.part_path) AS part_path,
       CASE WHEN d.part_path IS NULL THEN 'missing'
            WHEN l.part_path IS NULL THEN 'unlisted'
            WHEN l.listed_count <> d.actual_count THEN 'count_mismatch'
            ELSE 'ok' END AS status,
       l.listed_count, d.actual_count
FROM listed l FULL OUTER JOIN delivered d ON l.part_path = d.part_path
