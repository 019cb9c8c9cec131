-- Year-over-year sales growth from latest consolidated industrial statements.
WITH l AS (
  SELECT * FROM fundamentals
  QUALIFY row_number() OVER (PARTITION BY gvkey, datadate, indfmt, consol
    ORDER BY upd DESC, sale DESC NULLS LAST, "at" DESC NULLS LAST) = 1),
y AS (SELECT gvkey, fyear, arg_max(sale, datadate) AS sale FROM l WHERE indfmt = 'INDL' AND consol = 'C' GROUP BY ALL)
SELECT a.gvkey, a.fyear, a.sale, CASE WHEN b.sale <> 0 THEN a.sale / b.sale - 1 END AS growth
FROM y a LEFT JOIN y b ON a.gvkey = b.gvkey AND b.fyear = a.fyear - 1
