-- Active (title, issuer, location) groups listed on two or more websites.
SELECT jobTitle, issuer, location, count(DISTINCT website) AS websites, count(*) AS rows, count(DISTINCT url) AS urls
FROM jobs WHERE isExpired = 'False' GROUP BY ALL HAVING count(DISTINCT website) >= 2
