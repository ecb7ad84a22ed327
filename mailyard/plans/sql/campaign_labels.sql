-- Distinct campaign labels per channel and flow with row counts and date range.
SELECT 'email' AS channel, flow, Campaign_Name, count(*) AS n_rows, min(Date) AS first_date, max(Date) AS last_date
FROM email_stats WHERE Campaign_Name IS NOT NULL GROUP BY flow, Campaign_Name
UNION ALL
SELECT 'push', flow, Campaign_Name, count(*), min(Date), max(Date)
FROM push_stats WHERE Campaign_Name IS NOT NULL GROUP BY flow, Campaign_Name
UNION ALL
SELECT 'sms', flow, Campaign_Name, count(*), min(Date), max(Date)
FROM sms_stats WHERE Campaign_Name IS NOT NULL GROUP BY flow, Campaign_Name
