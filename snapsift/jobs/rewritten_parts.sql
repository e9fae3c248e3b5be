-- Parts listed in more than one sync round.
WITH r AS (SELECT DISTINCT part_path, sync_round, arrived_at FROM part_arrivals)
SELECT part_path, min(sync_round)::INTEGER AS first_round, max(sync_round)::INTEGER AS last_round,
       CASE WHEN max(arrived_at) > min(arrived_at) THEN 'rewritten' ELSE 'late_listing' END AS kind
FROM r GROUP BY part_path HAVING count(DISTINCT sync_round) > 1
