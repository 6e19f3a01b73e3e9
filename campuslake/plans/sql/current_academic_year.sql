-- The calendar row marking the current academic year.
SELECT ay_startyear, yr_session_id, ay_start, ay_end
FROM year_sessions
WHERE cy_offset = 0 AND ht_half_term = 'AU1'
