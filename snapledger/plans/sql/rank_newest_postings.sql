-- Global newest-first position of active history rows.
SELECT row_number() OVER (ORDER BY postedDate DESC NULLS LAST, url ASC, _id ASC) AS position,
       _id, url, postedDate
FROM jobs WHERE isExpired = 'False'
