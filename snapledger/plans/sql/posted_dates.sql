-- The calendar date each history row's printed posting date stands for.
WITH forms AS (
  SELECT _id, postedDate,
    CASE WHEN regexp_full_match(scrapeDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(scrapeDate AS DATE) END AS stored_on,
    CASE WHEN "timestamp" IS NOT NULL THEN CAST(epoch_ms("timestamp") AS DATE) END AS scraped_on,
    CASE WHEN regexp_full_match(postedDate, '[0-9]{4}[-][0-9]{2}[-][0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}')
           THEN replace(postedDate, '/', '-')
         WHEN regexp_full_match(postedDate, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
           THEN postedDate[7:10] || '-' || postedDate[4:5] || '-' || postedDate[1:2]
         WHEN regexp_full_match(postedDate, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2}, [0-9]{4}')
           THEN postedDate[9:12] || '-' || printf('%02d', (instr('JanFebMarAprMayJunJulAugSepOctNovDec', postedDate[1:3]) + 2) // 3)
                || '-' || postedDate[5:6] END AS iso,
    TRY_CAST(regexp_extract(postedDate, '^([0-9]+) days ago$', 1) AS INTEGER) AS ago
  FROM jobs)
SELECT _id, postedDate, coalesce(CASE WHEN iso >= '0001' THEN TRY_CAST(iso AS DATE) END,
                                 coalesce(scraped_on, stored_on) - ago) AS posted_on
FROM forms
