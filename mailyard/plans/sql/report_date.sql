-- Every distinct statistics date with its export text.
WITH d AS (
    SELECT Date FROM email_stats WHERE Date IS NOT NULL
    UNION SELECT Date FROM push_stats WHERE Date IS NOT NULL
    UNION SELECT Date FROM sms_stats WHERE Date IS NOT NULL
)
SELECT Date, strftime(Date, '%Y-%m-%d') AS text FROM d
