-- Daily spend per channel, non-cohort flow and Date: total sends times the
-- channel rate, exact, truncated toward zero.
WITH e AS (
    SELECT flow, Date, CAST(sum(coalesce(Total_Sent, 0)) AS BIGINT) AS total_sent
    FROM email_stats WHERE flow <> 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL
    GROUP BY flow, Date
), s AS (
    SELECT flow, Date, CAST(sum(coalesce(Sent, 0)) AS BIGINT) AS total_sent
    FROM sms_stats WHERE flow <> 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL
    GROUP BY flow, Date
)
SELECT 'email' AS channel, flow, Date, total_sent, CAST(trunc(total_sent * 0.02) AS BIGINT) AS spend FROM e
UNION ALL
SELECT 'sms', flow, Date, total_sent, CAST(trunc(total_sent * 0.14) AS BIGINT) FROM s
