-- Published rows whose flag is exactly the text 'False'.
SELECT _id, website, url, jobTitle, description, issuer, location, postalCode, postedDate,
       regionLocality, street, "timestamp", scrapeDate, false AS isExpired, listingId, matchingResults
FROM postedjobs WHERE isExpired = 'False'
