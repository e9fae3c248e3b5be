-- Arrivals of each entity split into bursts by quiet gaps of 30 minutes or more.
WITH e AS (SELECT DISTINCT entity, part_path, arrived_at FROM part_arrivals),
g AS (
  SELECT *, CASE WHEN lag(arrived_at) OVER w IS NULL
                   OR arrived_at - lag(arrived_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_burst
  FROM e WINDOW w AS (PARTITION BY entity ORDER BY arrived_at)
),
b AS (SELECT *, sum(new_burst) OVER (PARTITION BY entity ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT entity, min(arrived_at) AS burst_start, max(arrived_at) AS burst_end, count(*) AS n_events,
       count(DISTINCT part_path) AS n_parts
FROM b GROUP BY entity, burst
