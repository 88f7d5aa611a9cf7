-- keep_latest candidates against live published rows on url alone.
WITH cand AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY jobTitle, issuer, location
                 ORDER BY postedDate DESC NULLS LAST, url ASC, _id ASC) AS rn
                 FROM jobs WHERE isExpired = 'False') WHERE rn = 1),
pub AS (SELECT * FROM postedjobs WHERE isExpired = 'False')
SELECT 'new' AS change, c._id, c.url FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM pub p WHERE c.url IS NOT DISTINCT FROM p.url)
UNION ALL
SELECT 'vanished', p._id, p.url FROM pub p
WHERE EXISTS (SELECT 1 FROM cand) AND NOT EXISTS (SELECT 1 FROM cand c WHERE c.url IS NOT DISTINCT FROM p.url)
