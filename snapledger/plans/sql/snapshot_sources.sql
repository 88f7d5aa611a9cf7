-- Per (snapshot, website): arrival, rows and distinct urls.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id)
SELECT s.snapshot_id, s.website, snap.r AS received_at, count(*) AS rows, count(DISTINCT s.url) AS distinct_urls
FROM scrapes s JOIN snap USING (snapshot_id) GROUP BY s.snapshot_id, s.website, snap.r
