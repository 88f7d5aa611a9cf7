-- Active history rows whose website appears in scrapes (null equal to null).
SELECT _id, website, url, jobTitle, description, issuer, location, postalCode, postedDate,
       regionLocality, street, "timestamp", scrapeDate, false AS isExpired
FROM jobs j
WHERE isExpired = 'False'
  AND EXISTS (SELECT 1 FROM scrapes s WHERE s.website IS NOT DISTINCT FROM j.website)
