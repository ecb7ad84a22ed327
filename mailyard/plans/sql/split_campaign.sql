-- Week and Day of every distinct cohort campaign name, or malformed.
WITH names AS (
    SELECT Campaign_Name FROM email_stats WHERE flow = 'base_cohorts' AND Campaign_Name IS NOT NULL
    UNION SELECT Campaign_Name FROM push_stats WHERE flow = 'base_cohorts' AND Campaign_Name IS NOT NULL
    UNION SELECT Campaign_Name FROM sms_stats WHERE flow = 'base_cohorts' AND Campaign_Name IS NOT NULL
), judged AS (
    SELECT Campaign_Name,
           length(Campaign_Name) - length(replace(Campaign_Name, ':', '')) = 1
           AND length(split_part(Campaign_Name, ':', 2))
               - length(replace(split_part(Campaign_Name, ':', 2), '&', '')) = 1 AS ok
    FROM names
)
SELECT Campaign_Name,
       CASE WHEN ok THEN split_part(split_part(Campaign_Name, ':', 2), '&', 1) END AS Week,
       CASE WHEN ok THEN replace(split_part(split_part(Campaign_Name, ':', 2), '&', 2), ' ', '') END AS Day,
       NOT ok AS malformed
FROM judged
