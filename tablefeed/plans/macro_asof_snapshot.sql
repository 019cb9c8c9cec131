-- Macro values as known on 2020-06-30.
SELECT series_id, obs_date, value, realtime_start FROM macro_series
WHERE realtime_start <= DATE '2020-06-30'
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date
  ORDER BY realtime_start DESC, loaded_at DESC, value DESC NULLS LAST) = 1
