-- Check-digit validation of each firm's CUSIP: digits, A-Z as 10-35, * @ # as 36-38,
-- even positions doubled, digits of the results summed.
WITH chars AS (
  SELECT f.gvkey, t.i, substr(f.cusip, t.i, 1) AS c FROM firms f, range(1, 9) t(i)
), vals AS (
  SELECT gvkey, sum(d // 10 + d % 10) AS s FROM (
    SELECT gvkey, (CASE WHEN regexp_full_match(c, '[0-9]') THEN ascii(c) - 48
                        WHEN regexp_full_match(c, '[A-Z]') THEN ascii(c) - 55
                        WHEN c = '*' THEN 36 WHEN c = '@' THEN 37 WHEN c = '#' THEN 38 END)
                  * (CASE WHEN i % 2 = 0 THEN 2 ELSE 1 END) AS d
    FROM chars) GROUP BY gvkey
)
SELECT f.gvkey, f.cusip, substr(f.cusip, 1, 6) AS issuer, substr(f.cusip, 7, 2) AS issue,
  coalesce(length(f.cusip) = 9 AND regexp_full_match(substr(f.cusip, 1, 8), '[0-9A-Z*@#]{8}')
           AND substr(f.cusip, 9, 1) = CAST((10 - v.s % 10) % 10 AS VARCHAR), false) AS valid
FROM firms f JOIN vals v USING (gvkey)
