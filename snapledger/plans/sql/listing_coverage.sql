-- Live published rows per website and how many carry a real listing id.
SELECT website, count(*) AS published,
       count(*) FILTER (WHERE listingId IS NOT NULL AND listingId NOT IN ('None', '[]')) AS matched,
       CAST(count(*) FILTER (WHERE listingId IS NOT NULL AND listingId NOT IN ('None', '[]')) AS DOUBLE) / count(*) AS share
FROM postedjobs WHERE isExpired = 'False' GROUP BY website
