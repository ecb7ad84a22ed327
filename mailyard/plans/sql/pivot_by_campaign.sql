-- Segment report cells of every e-mail flow in long form.
SELECT flow, Date, Campaign_Name,
       CAST(sum(coalesce(Total_Sent, 0)) AS BIGINT) AS Total_Sent,
       CAST(sum(coalesce(Total_Open, 0)) AS BIGINT) AS Total_Open,
       CAST(sum(coalesce(Total_clicks, 0)) AS BIGINT) AS Total_clicks,
       CAST(sum(coalesce(Goal_1_Click_Through_Converted_Users, 0)) AS BIGINT) AS CTCR
FROM email_stats
WHERE flow <> 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL
GROUP BY flow, Date, Campaign_Name
