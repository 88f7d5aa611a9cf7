-- Per website and day: the urls of its last snapshot received before the day ends.
WITH arrived AS (SELECT snapshot_id, min(received_at) AS came FROM scrapes GROUP BY snapshot_id),
per_site AS (
  SELECT website, snapshot_id, came, count(DISTINCT url) AS open_urls
  FROM scrapes JOIN arrived USING (snapshot_id) GROUP BY ALL),
days AS (
  SELECT website, unnest(generate_series(min(came)::DATE, (SELECT max(came)::DATE FROM arrived), INTERVAL 1 DAY))::DATE AS day
  FROM per_site GROUP BY website)
SELECT d.website, day, snapshot_id, open_urls, date_diff('day', came::DATE, day) AS age_days
FROM days d JOIN per_site p ON p.website IS NOT DISTINCT FROM d.website AND came::DATE <= day
QUALIFY row_number() OVER (PARTITION BY d.website, day ORDER BY came DESC, snapshot_id DESC) = 1
