-- Live published rows that still match a candidate but share a url with a vanished row.
WITH cand AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY jobTitle, issuer, location
                 ORDER BY postedDate DESC NULLS LAST, url ASC, _id ASC) AS rn
                 FROM jobs WHERE isExpired = 'False') WHERE rn = 1),
pub AS (SELECT * FROM postedjobs WHERE isExpired = 'False'),
van AS (SELECT p.url FROM pub p
        WHERE EXISTS (SELECT 1 FROM cand) AND NOT EXISTS (SELECT 1 FROM cand c WHERE c.url IS NOT DISTINCT FROM p.url AND c.jobTitle IS NOT DISTINCT FROM p.jobTitle
     AND c.description IS NOT DISTINCT FROM p.description AND c.postedDate IS NOT DISTINCT FROM p.postedDate
     AND c.issuer IS NOT DISTINCT FROM p.issuer AND c.location IS NOT DISTINCT FROM p.location))
SELECT p._id, p.url, p.location FROM pub p
WHERE EXISTS (SELECT 1 FROM cand c WHERE c.url IS NOT DISTINCT FROM p.url AND c.jobTitle IS NOT DISTINCT FROM p.jobTitle
     AND c.description IS NOT DISTINCT FROM p.description AND c.postedDate IS NOT DISTINCT FROM p.postedDate
     AND c.issuer IS NOT DISTINCT FROM p.issuer AND c.location IS NOT DISTINCT FROM p.location)
  AND EXISTS (SELECT 1 FROM van v WHERE v.url IS NOT DISTINCT FROM p.url)
