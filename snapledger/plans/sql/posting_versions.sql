-- Each distinct content version with first/last arrival and scrape time.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id)
SELECT website, url, description, jobTitle, location, postalCode, postedDate,
       min(snap.r) AS first_received, max(snap.r) AS last_received, count(DISTINCT snapshot_id) AS snapshots,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM scrapes JOIN snap USING (snapshot_id)
GROUP BY website, url, description, jobTitle, location, postalCode, postedDate
