-- How each website prints posting dates.
WITH f AS (SELECT website, postedDate,
  CASE WHEN postedDate IS NULL THEN 'null'
       WHEN regexp_full_match(postedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
       WHEN regexp_full_match(postedDate, '[0-9]+ days ago') THEN 'relative'
       ELSE 'other' END AS format FROM scrapes)
SELECT website, format, count(*) AS rows, count(DISTINCT postedDate) AS distinct_values FROM f GROUP BY ALL
