-- Versions the previous snapshot of a website listed that a snapshot listing
-- under half of its distinct urls no longer lists.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT s.snapshot_id, s.website, snap.r, count(DISTINCT s.url) AS urls
          FROM scrapes s JOIN snap USING (snapshot_id) GROUP BY s.snapshot_id, s.website, snap.r),
ord AS (SELECT *, row_number() OVER (PARTITION BY website ORDER BY r, snapshot_id) AS o FROM pairs),
flagged AS (SELECT c.snapshot_id, c.website, p.snapshot_id AS prev_snapshot_id
            FROM ord c JOIN ord p ON p.website IS NOT DISTINCT FROM c.website AND p.o = c.o - 1
            WHERE c.urls < 0.5 * p.urls)
SELECT f.snapshot_id, f.website, f.prev_snapshot_id, b.url, b.jobTitle, b.description, b.location,
       b.postalCode, b.postedDate, count(*) AS listed_copies
FROM flagged f JOIN scrapes b
  ON b.snapshot_id = f.prev_snapshot_id AND b.website IS NOT DISTINCT FROM f.website
WHERE NOT EXISTS (
  SELECT 1 FROM scrapes c
  WHERE c.snapshot_id = f.snapshot_id AND c.website IS NOT DISTINCT FROM f.website
    AND c.url IS NOT DISTINCT FROM b.url AND c.description IS NOT DISTINCT FROM b.description
    AND c.jobTitle IS NOT DISTINCT FROM b.jobTitle AND c.location IS NOT DISTINCT FROM b.location
    AND c.postalCode IS NOT DISTINCT FROM b.postalCode AND c.postedDate IS NOT DISTINCT FROM b.postedDate)
GROUP BY ALL
