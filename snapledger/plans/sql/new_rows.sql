-- Batch (latest snapshot) rows whose version key matches no scoped active history row.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT snapshot_id, website FROM scrapes),
ranked AS (
  SELECT p.snapshot_id, p.website,
         row_number() OVER (PARTITION BY p.website ORDER BY snap.r DESC, p.snapshot_id DESC) AS rn
  FROM pairs p JOIN snap USING (snapshot_id)),
batch AS (
  SELECT s.* FROM scrapes s JOIN ranked r
    ON s.snapshot_id = r.snapshot_id AND s.website IS NOT DISTINCT FROM r.website
  WHERE r.rn = 1),
scope AS (
  SELECT * FROM jobs j WHERE isExpired = 'False'
    AND EXISTS (SELECT 1 FROM scrapes s WHERE s.website IS NOT DISTINCT FROM j.website))
SELECT b.snapshot_id, b.received_at, b.website, b.url, b.jobTitle, b.description, b.issuer,
       b.location, b.postalCode, b.postedDate, b.regionLocality, b.street, b."timestamp"
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM scope s WHERE b.url IS NOT DISTINCT FROM s.url AND b.description IS NOT DISTINCT FROM s.description
     AND b.jobTitle IS NOT DISTINCT FROM s.jobTitle AND b.location IS NOT DISTINCT FROM s.location
     AND b.postalCode IS NOT DISTINCT FROM s.postalCode AND b.postedDate IS NOT DISTINCT FROM s.postedDate)
