-- Listed part sizes per entity against a 128 MiB input partition size.
SELECT entity, count(*) AS n_parts, sum(content_length)::BIGINT AS total_bytes, max(content_length) AS max_bytes,
       count(*) FILTER (WHERE content_length > 134217728) AS n_oversized,
       sum(greatest(1, ceil(content_length / 134217728.0)))::BIGINT AS min_tasks
FROM snapshot_manifest GROUP BY entity
