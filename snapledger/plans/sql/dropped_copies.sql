-- Stage 2 new rows the earliest-copy rule removes, with the reason.
WITH cand AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY jobTitle, issuer, location
                 ORDER BY postedDate DESC NULLS LAST, url ASC, _id ASC) AS rn
                 FROM jobs WHERE isExpired = 'False') WHERE rn = 1),
pub AS (SELECT * FROM postedjobs WHERE isExpired = 'False'),
new AS (SELECT c.* FROM cand c WHERE NOT EXISTS (SELECT 1 FROM pub p WHERE
   c.url IS NOT DISTINCT FROM p.url AND c.jobTitle IS NOT DISTINCT FROM p.jobTitle
   AND c.description IS NOT DISTINCT FROM p.description AND c.postedDate IS NOT DISTINCT FROM p.postedDate
   AND c.issuer IS NOT DISTINCT FROM p.issuer AND c.location IS NOT DISTINCT FROM p.location)),
answers AS (SELECT name, postcode, street, region_locality, min(response) AS response FROM listing_matches GROUP BY ALL),
lid AS (SELECT name, postcode, street, region_locality,
    CASE WHEN res IS NULL THEN 'None'
         WHEN json_type(res, '$.listingId') = 'ARRAY' THEN
           '[' || array_to_string(list_transform(CAST(json_extract(res, '$.listingId') AS VARCHAR[]),
                                                 lambda x: '''' || x || ''''), ', ') || ']'
         WHEN json_type(res, '$.listingId') = 'VARCHAR' THEN json_extract_string(res, '$.listingId')
         WHEN json_type(res, '$.listingId') IS NULL OR json_type(res, '$.listingId') = 'NULL' THEN 'None'
         ELSE CAST(json_extract(res, '$.listingId') AS VARCHAR) END AS listingId
  FROM (SELECT *, CASE WHEN json_valid(response) AND json_type(response, '$.results') = 'OBJECT'
                       THEN json_extract(response, '$.results') END AS res FROM answers)),
en AS (SELECT n._id, n.url, n.jobTitle, n.issuer, coalesce(l.listingId, 'None') AS listingId, n."timestamp"
       FROM new n LEFT JOIN lid l ON coalesce(trim(n.issuer, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') = l.name AND coalesce(trim(n.postalCode, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') = l.postcode
         AND coalesce(trim(n.street, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') = l.street AND coalesce(trim(n.regionLocality, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') = l.region_locality),
g AS (SELECT jobTitle, listingId, issuer, min("timestamp") AS m FROM en
      WHERE jobTitle IS NOT NULL AND issuer IS NOT NULL GROUP BY ALL)
SELECT _id, url, jobTitle, issuer, listingId, "timestamp", 'null_key' AS reason FROM en
WHERE (SELECT count(*) FROM jobs WHERE isExpired = 'False') > 0 AND (jobTitle IS NULL OR issuer IS NULL)
UNION ALL
SELECT e._id, e.url, e.jobTitle, e.issuer, e.listingId, e."timestamp",
       CASE WHEN e."timestamp" IS NULL THEN 'null_timestamp' ELSE 'later_copy' END
FROM en e JOIN g USING (jobTitle, listingId, issuer)
WHERE g.m IS NOT NULL AND (e."timestamp" IS NULL OR e."timestamp" > g.m)
