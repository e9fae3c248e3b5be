-- Line texts delivered more than once, byte for byte, within each source.
WITH l AS (
  SELECT 'works' AS source, line_id, line FROM work_lines
  UNION ALL SELECT 'entities', line_id, line FROM entity_lines
  UNION ALL SELECT 'articles', line_id, line FROM article_lines
)
SELECT source, min(line_id) AS first_line_id, count(*) AS n_copies FROM l GROUP BY source, line HAVING count(*) >= 2
