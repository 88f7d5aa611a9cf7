-- Employer names united through shared listing ids, with their active postings.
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
united AS (SELECT name, min(other) AS employer, count(*) AS names FROM reached GROUP BY name),
counted AS (SELECT coalesce(trim(issuer, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS name, count(*) AS postings
            FROM jobs WHERE isExpired = 'False' GROUP BY 1)
SELECT name, employer, names, coalesce(postings, 0) AS postings,
       CAST(sum(coalesce(postings, 0)) OVER (PARTITION BY employer) AS BIGINT) AS employer_postings
FROM united LEFT JOIN counted USING (name)
