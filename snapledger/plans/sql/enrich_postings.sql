-- Listing id and evidence for every active history row.
WITH req AS (
  SELECT j.*, coalesce(trim(issuer, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS rq_name, coalesce(trim(postalCode, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS rq_postcode,
         coalesce(trim(street, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS rq_street, coalesce(trim(regionLocality, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS rq_region
  FROM jobs j WHERE isExpired = 'False'),
answers AS (SELECT name, postcode, street, region_locality, min(response) AS response
            FROM listing_matches GROUP BY ALL),
parsed AS (
  SELECT name, postcode, street, region_locality, res,
    CASE WHEN res IS NULL THEN 'None'
         WHEN json_type(res, '$.listingId') = 'ARRAY' THEN
           '[' || array_to_string(list_transform(CAST(json_extract(res, '$.listingId') AS VARCHAR[]),
                                                 lambda x: '''' || x || ''''), ', ') || ']'
         WHEN json_type(res, '$.listingId') = 'VARCHAR' THEN json_extract_string(res, '$.listingId')
         WHEN json_type(res, '$.listingId') IS NULL OR json_type(res, '$.listingId') = 'NULL' THEN 'None'
         ELSE CAST(json_extract(res, '$.listingId') AS VARCHAR) END AS listingId,
    CASE WHEN json_type(res, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(res, '$.score') AS DOUBLE) END AS score,
    CASE WHEN json_type(res, '$.textMatch') = 'VARCHAR' THEN json_extract_string(res, '$.textMatch') END AS textMatch,
    CASE WHEN json_type(res, '$.near') = 'VARCHAR' THEN json_extract_string(res, '$.near') END AS near,
    CASE WHEN json_type(res, '$.notes') = 'VARCHAR' THEN json_extract_string(res, '$.notes') END AS notes
  FROM (SELECT *, CASE WHEN json_valid(response) AND json_type(response, '$.results') = 'OBJECT'
                       THEN json_extract(response, '$.results') END AS res FROM answers))
SELECT r._id, coalesce(p.listingId, 'None') AS listingId,
       CASE WHEN p.name IS NOT NULL THEN
         {'score': p.score, 'textMatch': p.textMatch, 'near': p.near, 'notes': p.notes} END AS matchingResults
FROM req r LEFT JOIN parsed p
  ON r.rq_name = p.name AND r.rq_postcode = p.postcode AND r.rq_street = p.street AND r.rq_region = p.region_locality
