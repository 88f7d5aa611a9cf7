-- Posting versions with the unbroken runs of their website's snapshots that list them.
WITH arrived AS (SELECT snapshot_id, min(received_at) AS came FROM scrapes GROUP BY snapshot_id),
snaps AS (
  SELECT website, snapshot_id, came, row_number() OVER w AS k, lead(came) OVER w AS next_at
  FROM (SELECT DISTINCT website, snapshot_id FROM scrapes) JOIN arrived USING (snapshot_id)
  WINDOW w AS (PARTITION BY website ORDER BY came, snapshot_id)),
listed AS (
  SELECT DISTINCT s.website, url, description, jobTitle, location, postalCode, postedDate, s.snapshot_id, came, k, next_at
  FROM scrapes s JOIN snaps n ON n.snapshot_id = s.snapshot_id AND n.website IS NOT DISTINCT FROM s.website),
runs AS (
  SELECT *, k - row_number() OVER (PARTITION BY website, url, description, jobTitle, location, postalCode, postedDate
                                   ORDER BY k) AS run
  FROM listed)
SELECT website, url, description, jobTitle, location, postalCode, postedDate, arg_min(snapshot_id, k) AS from_snapshot,
       min(came) AS valid_from, last(next_at ORDER BY k) AS valid_to, count(*) AS snapshots
FROM runs
GROUP BY website, url, description, jobTitle, location, postalCode, postedDate, run
