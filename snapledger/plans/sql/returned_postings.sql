-- Runs of snapshots missing a url that ended with the url listed again.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT s.snapshot_id, s.website, snap.r FROM scrapes s JOIN snap USING (snapshot_id)),
ord AS (SELECT *, row_number() OVER (PARTITION BY website ORDER BY r, snapshot_id) AS o,
               count(*) OVER (PARTITION BY website) AS n FROM pairs),
pres AS (SELECT DISTINCT s.website, s.url, o.o FROM scrapes s JOIN ord o
           ON s.snapshot_id = o.snapshot_id AND s.website IS NOT DISTINCT FROM o.website),
g AS (SELECT website, url, o, lag(o) OVER (PARTITION BY website, url ORDER BY o) AS prev FROM pres)
SELECT g.website, g.url, a.snapshot_id AS gone_snapshot, b.snapshot_id AS back_snapshot,
       g.o - g.prev - 1 AS missed, a.r AS gone_at, b.r AS back_at
FROM g JOIN ord a ON a.website IS NOT DISTINCT FROM g.website AND a.o = g.prev + 1
       JOIN ord b ON b.website IS NOT DISTINCT FROM g.website AND b.o = g.o
WHERE g.o - g.prev > 1
