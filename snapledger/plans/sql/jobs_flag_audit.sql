-- History rows whose flag is neither 'True' nor 'False'.
SELECT _id, website, url, isExpired AS raw_flag FROM jobs
WHERE isExpired IS NULL OR isExpired NOT IN ('True', 'False')
