-- Live published rows at the least non-null timestamp of their (title, listing, issuer) group.
WITH live AS (SELECT * FROM postedjobs WHERE isExpired = 'False'
              AND jobTitle IS NOT NULL AND listingId IS NOT NULL AND issuer IS NOT NULL),
g AS (SELECT jobTitle, listingId, issuer, min("timestamp") AS m FROM live GROUP BY ALL)
SELECT l._id, l.website, l.url, l.jobTitle, l.description, l.issuer, l.location, l.postalCode, l.postedDate, l.regionLocality, l.street, l."timestamp", l.scrapeDate, false AS isExpired, l.listingId, l.matchingResults
FROM live l JOIN g USING (jobTitle, listingId, issuer)
WHERE l."timestamp" = g.m OR g.m IS NULL
