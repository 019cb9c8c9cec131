-- Maximum stored datadate and gvkey.
SELECT max(datadate) AS max_datadate, max(gvkey) AS max_gvkey FROM prices_daily
