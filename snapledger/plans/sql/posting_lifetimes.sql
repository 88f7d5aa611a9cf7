-- Per (website, url): first/last listing, listings, misses in between, days.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT s.snapshot_id, s.website, snap.r FROM scrapes s JOIN snap USING (snapshot_id)),
ord AS (SELECT *, row_number() OVER (PARTITION BY website ORDER BY r, snapshot_id) AS o,
               count(*) OVER (PARTITION BY website) AS n FROM pairs),
pres AS (SELECT DISTINCT s.website, s.url, s.snapshot_id FROM scrapes s)
SELECT p.website, p.url, min(o.r) AS first_seen, max(o.r) AS last_seen, count(*) AS listed,
       max(o.o) - min(o.o) + 1 - count(*) AS missed,
       (epoch_us(max(o.r)) - epoch_us(min(o.r))) / 86400000000.0 AS days
FROM pres p JOIN ord o ON p.snapshot_id = o.snapshot_id AND p.website IS NOT DISTINCT FROM o.website
GROUP BY p.website, p.url
