-- Whether each feed is due at local time 2024-07-01 10:00.  Daily: cursor + gap days on or
-- before that date and run hour at most 10.  Hourly: cursor before that date, or on it with
-- cursor hour + gap at most 10.  Other run types (case matters) never.  An empty or unreadable
-- cursor means never run, so due; a missing gap or run hour counts as 0, and a missing cursor
-- hour on the run date as due.
SELECT feed_id,
       coalesce(CASE
           WHEN run_type = 'Daily' THEN
               d IS NULL
               OR (d + to_days(coalesce(run_gap, 0)) <= DATE '2024-07-01' AND coalesce(run_hour, 0) <= 10)
           WHEN run_type = 'Hourly' THEN
               d IS NULL
               OR d < DATE '2024-07-01'
               OR (d = DATE '2024-07-01' AND (last_run_hour IS NULL OR last_run_hour + coalesce(run_gap, 0) <= 10))
           ELSE false
       END, false) AS due
FROM (SELECT *, CAST(try_strptime(last_run_date, '%Y-%m-%d') AS DATE) AS d FROM report_feeds) AS f
