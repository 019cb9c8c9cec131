-- Longest value in characters of each text column of firms, and its SQL text type.
WITH w AS (
  SELECT 'conm' AS column_name, max(length(conm)) AS m FROM firms
  UNION ALL SELECT 'tic', max(length(tic)) FROM firms
  UNION ALL SELECT 'cusip', max(length(cusip)) FROM firms
  UNION ALL SELECT 'fic', max(length(fic)) FROM firms
  UNION ALL SELECT 'busdesc', max(length(busdesc)) FROM firms
)
SELECT column_name, CAST(m AS INTEGER) AS max_chars,
  CASE WHEN m IS NULL OR m > 255 THEN 'TEXT' ELSE 'VARCHAR(' || greatest(m, 1) || ')' END AS sql_type
FROM w
