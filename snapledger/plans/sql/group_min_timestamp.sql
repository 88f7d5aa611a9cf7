-- Earliest timestamp, size and ties per (title, listing, issuer) of live published rows.
WITH live AS (SELECT * FROM postedjobs WHERE isExpired = 'False'
              AND jobTitle IS NOT NULL AND listingId IS NOT NULL AND issuer IS NOT NULL),
g AS (SELECT jobTitle, listingId, issuer, min("timestamp") AS min_timestamp, count(*) AS rows FROM live GROUP BY ALL)
SELECT g.jobTitle, g.listingId, g.issuer, g.min_timestamp, g.rows,
       (SELECT count(*) FROM live l WHERE l.jobTitle = g.jobTitle AND l.listingId = g.listingId
          AND l.issuer = g.issuer AND l."timestamp" = g.min_timestamp) AS tied
FROM g
