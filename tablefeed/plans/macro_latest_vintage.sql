-- Newest vintage of each macro observation.
SELECT series_id, obs_date, value, realtime_start FROM macro_series
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date
  ORDER BY realtime_start DESC, loaded_at DESC, value DESC NULLS LAST) = 1
