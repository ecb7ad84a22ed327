-- What the channels reached, converted and cost by flow and day; null where a channel has no row.
WITH e AS (
    SELECT flow, Date, sum(coalesce(Total_Sent, 0)) AS n, sum(coalesce(Goal_1_Click_Through_Converted_Users, 0)) AS c
    FROM email_stats WHERE flow <> 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL GROUP BY ALL
), p AS (
    SELECT flow, Date, sum(coalesce(All_Platform_Impressions, 0)) AS n,
           sum(coalesce(Goal_1_Click_Through_Converted_Users_All_Platform, 0)) AS c
    FROM push_stats WHERE flow <> 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL GROUP BY ALL
), s AS (
    SELECT flow, Date, sum(coalesce(Sent, 0)) AS n, sum(coalesce(Goal_1_Conversions, 0)) AS c
    FROM sms_stats WHERE flow <> 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL GROUP BY ALL
), joined AS (
    SELECT flow, Date, e.n AS email_sent, p.n AS push_impressions, s.n AS sms_sent,
           e.c AS email_converted, p.c AS push_converted, s.c AS sms_converted,
           coalesce(e.n * 2 // 100, 0) + coalesce(s.n * 14 // 100, 0) AS spend
    FROM e FULL JOIN p USING (flow, Date) FULL JOIN s USING (flow, Date)
)
SELECT flow, Date, CAST(email_sent AS BIGINT) AS email_sent, CAST(push_impressions AS BIGINT) AS push_impressions,
       CAST(sms_sent AS BIGINT) AS sms_sent, CAST(email_converted AS BIGINT) AS email_converted,
       CAST(push_converted AS BIGINT) AS push_converted, CAST(sms_converted AS BIGINT) AS sms_converted,
       CAST(spend AS BIGINT) AS spend,
       CAST(spend AS DOUBLE)
           / nullif(coalesce(email_converted, 0) + coalesce(push_converted, 0) + coalesce(sms_converted, 0), 0)
           AS spend_per_conversion
FROM joined
