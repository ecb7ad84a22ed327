-- Per flow and Date, each e-mail counter summed over all campaigns.
SELECT flow, Date,
       CAST(sum(coalesce(Total_Sent, 0)) AS BIGINT) AS Sent_Total,
       CAST(sum(coalesce(Total_Open, 0)) AS BIGINT) AS Open_Total,
       CAST(sum(coalesce(Total_clicks, 0)) AS BIGINT) AS Clicks_Total,
       CAST(sum(coalesce(Goal_1_Click_Through_Converted_Users, 0)) AS BIGINT) AS CTR_Total
FROM email_stats
WHERE flow <> 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL
GROUP BY flow, Date
