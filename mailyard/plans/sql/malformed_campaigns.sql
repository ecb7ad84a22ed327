-- Cohort rows whose campaign name cannot be split into week and day, with the reason.
WITH rows AS (
    SELECT 'email' AS channel, Campaign_Name FROM email_stats WHERE flow = 'base_cohorts'
    UNION ALL SELECT 'push', Campaign_Name FROM push_stats WHERE flow = 'base_cohorts'
    UNION ALL SELECT 'sms', Campaign_Name FROM sms_stats WHERE flow = 'base_cohorts'
), judged AS (
    SELECT channel, Campaign_Name,
           CASE WHEN Campaign_Name IS NULL THEN 'null_name'
                WHEN length(Campaign_Name) - length(replace(Campaign_Name, ':', '')) <> 1 THEN 'colon'
                WHEN length(split_part(Campaign_Name, ':', 2))
                     - length(replace(split_part(Campaign_Name, ':', 2), '&', '')) <> 1 THEN 'ampersand'
           END AS reason
    FROM rows
)
SELECT channel, Campaign_Name, reason, count(*) AS n_rows
FROM judged WHERE reason IS NOT NULL GROUP BY channel, Campaign_Name, reason
