-- Versions appearing and disappearing between consecutive snapshots of a website.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT s.snapshot_id, s.website, snap.r FROM scrapes s JOIN snap USING (snapshot_id)),
ord AS (SELECT *, row_number() OVER (PARTITION BY website ORDER BY r, snapshot_id) AS o,
               count(*) OVER (PARTITION BY website) AS n FROM pairs),
v AS (SELECT DISTINCT s.snapshot_id, s.website, s.url, s.description, s.jobTitle, s.location, s.postalCode, s.postedDate, o.o
      FROM scrapes s JOIN ord o ON s.snapshot_id = o.snapshot_id AND s.website IS NOT DISTINCT FROM o.website)
SELECT cur.snapshot_id, cur.website, prev.snapshot_id AS prev_snapshot_id,
  (SELECT count(*) FROM v a WHERE a.snapshot_id = cur.snapshot_id AND a.website IS NOT DISTINCT FROM cur.website
     AND NOT EXISTS (SELECT 1 FROM v b WHERE b.website IS NOT DISTINCT FROM a.website AND b.o = a.o - 1
       AND b.url IS NOT DISTINCT FROM a.url AND b.description IS NOT DISTINCT FROM a.description
       AND b.jobTitle IS NOT DISTINCT FROM a.jobTitle AND b.location IS NOT DISTINCT FROM a.location
       AND b.postalCode IS NOT DISTINCT FROM a.postalCode AND b.postedDate IS NOT DISTINCT FROM a.postedDate)) AS appeared,
  (SELECT count(*) FROM v b WHERE prev.snapshot_id IS NOT NULL AND b.snapshot_id = prev.snapshot_id
     AND b.website IS NOT DISTINCT FROM cur.website
     AND NOT EXISTS (SELECT 1 FROM v a WHERE a.website IS NOT DISTINCT FROM b.website AND a.o = b.o + 1
       AND b.url IS NOT DISTINCT FROM a.url AND b.description IS NOT DISTINCT FROM a.description
       AND b.jobTitle IS NOT DISTINCT FROM a.jobTitle AND b.location IS NOT DISTINCT FROM a.location
       AND b.postalCode IS NOT DISTINCT FROM a.postalCode AND b.postedDate IS NOT DISTINCT FROM a.postedDate)) AS gone
FROM ord cur LEFT JOIN ord prev ON prev.website IS NOT DISTINCT FROM cur.website AND prev.o = cur.o - 1
