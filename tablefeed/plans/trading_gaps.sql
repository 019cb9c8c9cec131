-- Gaps of five or more weekdays between consecutive stored days.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
),
pairs AS (
  SELECT gvkey, iid, datadate AS gap_start, lead(datadate) OVER (PARTITION BY gvkey, iid ORDER BY datadate) AS gap_end
  FROM cur)
SELECT gvkey, iid, gap_start, gap_end,
  CAST((SELECT count(*) FROM range(gap_start + 1, gap_end, INTERVAL 1 DAY) t(d) WHERE isodow(d) <= 5) AS INTEGER) AS missing_weekdays
FROM pairs WHERE gap_end IS NOT NULL AND missing_weekdays >= 5
