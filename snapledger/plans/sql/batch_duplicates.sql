-- Rows occurring two or more times identically within a snapshot.
SELECT snapshot_id, received_at, website, url, jobTitle, description, issuer, location, postalCode,
       postedDate, regionLocality, street, "timestamp", count(*) AS copies
FROM scrapes GROUP BY ALL HAVING count(*) >= 2
