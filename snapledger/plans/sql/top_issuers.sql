-- The twenty employers (stripped names) with the most live published rows.
WITH e AS (SELECT trim(issuer, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS emp, website FROM postedjobs WHERE isExpired = 'False'),
c AS (SELECT emp, count(*) AS postings, count(DISTINCT website) AS websites FROM e
      WHERE emp IS NOT NULL AND emp <> '' GROUP BY emp)
SELECT * FROM (SELECT row_number() OVER (ORDER BY postings DESC, emp ASC) AS rank, emp AS issuer, postings, websites FROM c)
WHERE rank <= 20
