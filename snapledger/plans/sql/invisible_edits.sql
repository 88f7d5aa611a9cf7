-- Versions whose (issuer, street, regionLocality) text varied.
SELECT website, url, description, jobTitle, location, postalCode, postedDate,
       count(DISTINCT (issuer, street, regionLocality)) AS variants, count(DISTINCT snapshot_id) AS snapshots
FROM scrapes GROUP BY website, url, description, jobTitle, location, postalCode, postedDate
HAVING count(DISTINCT (issuer, street, regionLocality)) >= 2
