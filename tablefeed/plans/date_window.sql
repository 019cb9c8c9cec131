-- CSENT rows from 2020-01-01 to 2021-12-31, numbered by date.
SELECT row_number() OVER (ORDER BY obs_date, realtime_start, value NULLS FIRST) AS ord, obs_date, value, realtime_start
FROM macro_series WHERE series_id = 'CSENT' AND obs_date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
