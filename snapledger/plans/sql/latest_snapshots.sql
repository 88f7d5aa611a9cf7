-- Every scrapes row of each website's latest snapshot (last by the snapshot's
-- least received_at, then snapshot_id).
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT snapshot_id, website FROM scrapes),
ranked AS (
  SELECT p.snapshot_id, p.website,
         row_number() OVER (PARTITION BY p.website ORDER BY snap.r DESC, p.snapshot_id DESC) AS rn
  FROM pairs p JOIN snap USING (snapshot_id))
SELECT s.snapshot_id, s.received_at, s.website, s.url, s.jobTitle, s.description, s.issuer,
       s.location, s.postalCode, s.postedDate, s.regionLocality, s.street, s."timestamp"
FROM scrapes s JOIN ranked r
  ON s.snapshot_id = r.snapshot_id AND s.website IS NOT DISTINCT FROM r.website
WHERE r.rn = 1
