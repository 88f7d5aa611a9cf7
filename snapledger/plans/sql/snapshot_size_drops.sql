-- Website snapshots listing under half the previous snapshot's distinct urls.
WITH snap AS (SELECT snapshot_id, min(received_at) AS r FROM scrapes GROUP BY snapshot_id),
pairs AS (SELECT DISTINCT s.snapshot_id, s.website, snap.r FROM scrapes s JOIN snap USING (snapshot_id)),
ord AS (SELECT *, row_number() OVER (PARTITION BY website ORDER BY r, snapshot_id) AS o,
               count(*) OVER (PARTITION BY website) AS n FROM pairs),
u AS (SELECT o.snapshot_id, o.website, o.o, (SELECT count(DISTINCT s.url) FROM scrapes s WHERE s.snapshot_id = o.snapshot_id
        AND s.website IS NOT DISTINCT FROM o.website) AS urls FROM ord o)
SELECT c.snapshot_id, c.website, c.urls, p.urls AS prev_urls, 1.0 - CAST(c.urls AS DOUBLE) / p.urls AS "drop"
FROM u c JOIN u p ON p.website IS NOT DISTINCT FROM c.website AND p.o = c.o - 1
WHERE c.urls < 0.5 * p.urls
