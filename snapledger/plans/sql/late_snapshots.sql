-- Snapshots scraped earlier than an earlier-arrived snapshot of the same website.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT s.snapshot_id, s.website, snap.r FROM scrapes s JOIN snap USING (snapshot_id)),
ord AS (SELECT *, row_number() OVER (PARTITION BY website ORDER BY r, snapshot_id) AS o,
               count(*) OVER (PARTITION BY website) AS n FROM pairs),
sc AS (SELECT s.snapshot_id, s.website, max(s."timestamp") AS scraped FROM scrapes s GROUP BY ALL HAVING max(s."timestamp") IS NOT NULL),
j AS (SELECT sc.*, o.o FROM sc JOIN ord o ON sc.snapshot_id = o.snapshot_id AND sc.website IS NOT DISTINCT FROM o.website),
p AS (SELECT a.snapshot_id, a.website, a.scraped,
             (SELECT max(b.scraped) FROM j b WHERE b.website IS NOT DISTINCT FROM a.website AND b.o < a.o) AS prior_scraped FROM j a)
SELECT snapshot_id, website, scraped, prior_scraped, prior_scraped - scraped AS lag_ms FROM p WHERE scraped < prior_scraped
