-- Last arrival per website and whether it trails the newest arrival by over 7 days.
SELECT website, max(received_at) AS last_received, count(DISTINCT snapshot_id) AS snapshots, count(*) AS rows,
       epoch_us((SELECT max(received_at) FROM scrapes)) - epoch_us(max(received_at)) > 604800000000 AS stale
FROM scrapes GROUP BY website
