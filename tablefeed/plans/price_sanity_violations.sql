-- Current rows breaking a basic price rule, one row per rule.
WITH cur AS (
  SELECT * FROM prices_daily
  WHERE gvkey IS NOT NULL AND datadate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY gvkey, iid, datadate
    ORDER BY loaded_at DESC NULLS LAST, prccd DESC NULLS LAST, cshtrd DESC NULLS LAST) = 1
)
SELECT gvkey, iid, datadate, 'high_below_low' AS rule FROM cur WHERE prchd < prcld
UNION ALL SELECT gvkey, iid, datadate, 'close_above_high' FROM cur WHERE prccd > prchd
UNION ALL SELECT gvkey, iid, datadate, 'close_below_low' FROM cur WHERE prccd < prcld
UNION ALL SELECT gvkey, iid, datadate, 'nonpositive_close' FROM cur WHERE prccd <= 0
UNION ALL SELECT gvkey, iid, datadate, 'negative_volume' FROM cur WHERE cshtrd < 0
UNION ALL SELECT gvkey, iid, datadate, 'nonpositive_factor' FROM cur WHERE ajexdi <= 0
