-- One newest active history row per (jobTitle, issuer, location).
SELECT _id, website, url, jobTitle, description, issuer, location, postalCode, postedDate,
       regionLocality, street, "timestamp", scrapeDate, false AS isExpired
FROM (SELECT *, row_number() OVER (PARTITION BY jobTitle, issuer, location
                                   ORDER BY postedDate DESC NULLS LAST, url ASC, _id ASC) AS rn
      FROM jobs WHERE isExpired = 'False')
WHERE rn = 1
