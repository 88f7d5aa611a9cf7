-- Per website and duration at which postings ended: share of its postings that last longer.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT s.snapshot_id, s.website, snap.r FROM scrapes s JOIN snap USING (snapshot_id)),
ord AS (SELECT *, row_number() OVER w AS o, lead(r) OVER w AS after FROM pairs WINDOW w AS (PARTITION BY website ORDER BY r, snapshot_id)),
spans AS (
  SELECT s.website, s.url, min(o.o) AS first, min(o.r) AS since, max(o.r) AS seen, arg_max(struct_pack(after := o.after), o.o).after AS gone
  FROM scrapes s JOIN ord o ON s.snapshot_id = o.snapshot_id AND s.website IS NOT DISTINCT FROM o.website
  GROUP BY s.website, s.url HAVING min(o.o) > 1),
lasted AS (
  SELECT website, (epoch_us(coalesce(gone, seen)) - epoch_us(since)) // 86400000000 AS days, count(*) AS n, count(gone) AS ended
  FROM spans GROUP BY ALL),
risk AS (SELECT website, days, ended, sum(n) OVER (PARTITION BY website ORDER BY days DESC) AS at_risk FROM lasted)
SELECT website, days, CAST(at_risk AS BIGINT) AS at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY website ORDER BY days) AS survival
FROM risk WHERE ended > 0
