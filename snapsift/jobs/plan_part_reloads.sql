-- Listings of part files that call for a load, a reload or waiting.
WITH listed AS (
  SELECT l.*, m.content_length AS stated_bytes,
         m.url IS NULL OR l.size_bytes = m.content_length AS complete
  FROM (SELECT DISTINCT * FROM part_listings) l
  LEFT JOIN (SELECT DISTINCT url, content_length FROM snapshot_manifest) m
    ON m.url = 's3://example-snapshot-bucket/data/' || l.part_path
), complete AS (
  SELECT part_path, sync_round, lower(checksum) AS checksum,
         lag(lower(checksum)) OVER (PARTITION BY part_path ORDER BY sync_round) AS earlier
  FROM listed WHERE complete
)
SELECT part_path, sync_round, 'incomplete' AS action, stated_bytes FROM listed WHERE NOT complete
UNION ALL
SELECT c.part_path, c.sync_round, CASE WHEN c.earlier IS NULL THEN 'load' ELSE 'reload' END, l.stated_bytes
FROM complete c JOIN listed l USING (part_path, sync_round)
WHERE c.earlier IS DISTINCT FROM c.checksum
