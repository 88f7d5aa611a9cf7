-- Positions open, opened and closed per employer and month, each counted once over all websites.
WITH RECURSIVE names AS (SELECT DISTINCT name FROM listing_matches WHERE name <> ''),
found AS (SELECT name, json_extract(response, '$.results.listingId') AS v FROM listing_matches
          WHERE name <> '' AND json_valid(response)),
held AS (SELECT DISTINCT name, id FROM (
    SELECT name, v ->> '$' AS id FROM found WHERE json_type(v) = 'VARCHAR'
    UNION ALL
    SELECT name, x ->> '$' FROM (SELECT name, unnest(CAST(v AS JSON[])) AS x FROM found WHERE json_type(v) = 'ARRAY')
    WHERE json_type(x) = 'VARCHAR') WHERE id <> ''),
reached(name, other) AS (
    SELECT name, name FROM names
    UNION
    SELECT r.name, b.name FROM reached r JOIN held a ON a.name = r.other JOIN held b ON b.id = a.id),
united AS (SELECT name, min(other) AS employer FROM reached GROUP BY name),
snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT website, snapshot_id, r FROM scrapes JOIN snap USING (snapshot_id)),
months AS (SELECT unnest(generate_series(date_trunc('month', min(r)), date_trunc('month', max(r)), INTERVAL 1 MONTH)) AS m FROM snap),
shown AS (
  SELECT m, website, snapshot_id FROM months JOIN pairs ON r < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, website ORDER BY r DESC, snapshot_id DESC) = 1),
listed AS (
  SELECT m, jobTitle, location, trim(issuer, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS name
  FROM scrapes s JOIN shown h ON s.snapshot_id = h.snapshot_id AND s.website IS NOT DISTINCT FROM h.website),
open AS (SELECT DISTINCT m, coalesce(employer, name) AS employer, jobTitle, location FROM listed LEFT JOIN united USING (name) WHERE name <> ''),
marked AS (
  SELECT *, lag(m) OVER w IS NOT DISTINCT FROM CAST(m - INTERVAL 1 MONTH AS TIMESTAMP) AS before,
         lead(m) OVER w IS NOT DISTINCT FROM CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS after
  FROM open WINDOW w AS (PARTITION BY employer, jobTitle, location ORDER BY m)),
counted AS (
  SELECT employer, m, count(*) AS n, count(*) FILTER (NOT before) AS opened FROM marked GROUP BY ALL),
ended AS (SELECT employer, m + INTERVAL 1 MONTH AS m, count(*) AS closed FROM marked WHERE NOT after GROUP BY ALL),
calendar AS (SELECT employer, months.m FROM (SELECT employer, min(m) AS since FROM open GROUP BY employer) JOIN months ON months.m >= since)
SELECT employer, strftime(m, '%Y-%m') AS month, coalesce(n, 0) AS open_positions, coalesce(opened, 0) AS opened, coalesce(closed, 0) AS closed
FROM calendar LEFT JOIN counted USING (employer, m) LEFT JOIN ended USING (employer, m)
