-- The active history row per (jobTitle, issuer, location) that was stored first.
WITH stored AS (SELECT _id, min(insert_seq) AS seq FROM job_inserts GROUP BY _id)
SELECT _id, website, url, jobTitle, description, issuer, location, postalCode, postedDate,
       regionLocality, street, "timestamp", scrapeDate, false AS isExpired
FROM (SELECT j.*, row_number() OVER (PARTITION BY jobTitle, issuer, location ORDER BY seq ASC NULLS LAST, j._id) AS rn
      FROM jobs j LEFT JOIN stored s ON s._id = j._id WHERE isExpired = 'False')
WHERE rn = 1
