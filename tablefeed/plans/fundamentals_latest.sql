-- Latest version of each annual statement.
SELECT * FROM fundamentals
QUALIFY row_number() OVER (PARTITION BY gvkey, datadate, indfmt, consol
  ORDER BY upd DESC, sale DESC NULLS LAST, "at" DESC NULLS LAST) = 1
