-- Urls with two or more active history rows.
SELECT website, url, count(*) AS active_rows,
       count(DISTINCT (description, jobTitle, location, postalCode, postedDate)) AS versions,
       min(scrapeDate) AS oldest_scrape, max(scrapeDate) AS newest_scrape
FROM jobs WHERE isExpired = 'False' GROUP BY website, url HAVING count(*) >= 2
