-- Stated and delivered parts and records per snapshot entity.
WITH delivered AS (
  SELECT 'works' AS entity, folder, part_name, count(*) AS n FROM work_lines GROUP BY 1, 2, 3
  UNION ALL
  SELECT entity, folder, part_name, count(*) FROM entity_lines GROUP BY 1, 2, 3
), d AS (
  SELECT entity, count(*) AS delivered_parts, sum(n) AS delivered_lines FROM delivered GROUP BY 1
), l AS (
  SELECT entity, count(*) AS listed_parts, sum(record_count) AS listed_records, sum(content_length) AS listed_bytes
  FROM snapshot_manifest GROUP BY 1
)
SELECT coalesce(l.entity, d.entity) AS entity,
       coalesce(listed_parts, 0)::BIGINT AS listed_parts, coalesce(listed_records, 0)::BIGINT AS listed_records,
       coalesce(listed_bytes, 0)::BIGINT AS listed_bytes, coalesce(delivered_parts, 0)::BIGINT AS delivered_parts,
       coalesce(delivered_lines, 0)::BIGINT AS delivered_lines
FROM l FULL OUTER JOIN d ON l.entity = d.entity
