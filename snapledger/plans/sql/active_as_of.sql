-- Rows of each website's last snapshot received by 2026-04-01T00:00:00Z.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT s.snapshot_id, s.website, snap.r FROM scrapes s JOIN snap USING (snapshot_id)
          WHERE snap.r <= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY website ORDER BY r DESC, snapshot_id DESC) AS rn FROM pairs) WHERE rn = 1)
SELECT s.snapshot_id, s.received_at, s.website, s.url, s.jobTitle, s.description, s.issuer, s.location,
       s.postalCode, s.postedDate, s.regionLocality, s.street, s."timestamp"
FROM scrapes s JOIN last l ON s.snapshot_id = l.snapshot_id AND s.website IS NOT DISTINCT FROM l.website
