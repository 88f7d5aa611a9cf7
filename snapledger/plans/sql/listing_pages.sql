-- Per matched listing id: live postings, websites and the ten newest postings.
WITH held AS (
  SELECT p.*, unnest(list_distinct(CASE
      WHEN listingId IS NULL OR listingId IN ('', 'None', '[]') THEN []
      WHEN regexp_full_match(listingId, '\[''[^'']*''(, ''[^'']*'')*\]') THEN regexp_extract_all(listingId, '''([^'']*)''', 1)
      ELSE [listingId] END)) AS listing_id
  FROM postedjobs p WHERE isExpired = 'False')
SELECT listing_id, count(*) AS postings, count(DISTINCT website) AS websites,
       list({'_id': _id, 'url': url, 'jobTitle': jobTitle, 'location': location}
            ORDER BY "timestamp" DESC NULLS LAST, _id)[1:10] AS newest
FROM held GROUP BY listing_id
