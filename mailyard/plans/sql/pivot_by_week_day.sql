-- Cohort e-mail cells per Date, Week and Day label in long form.
WITH split AS (
    SELECT Date, split_part(split_part(Campaign_Name, ':', 2), '&', 1) AS Week,
           replace(split_part(split_part(Campaign_Name, ':', 2), '&', 2), ' ', '') AS Day,
           Total_Sent, Total_Open, Total_clicks, Goal_1_Click_Through_Converted_Users
    FROM email_stats
    WHERE flow = 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL
      AND length(Campaign_Name) - length(replace(Campaign_Name, ':', '')) = 1
      AND length(split_part(Campaign_Name, ':', 2)) - length(replace(split_part(Campaign_Name, ':', 2), '&', '')) = 1
)
SELECT Date, Week, Day,
       CAST(sum(coalesce(Total_Sent, 0)) AS BIGINT) AS Total_Sent,
       CAST(sum(coalesce(Total_Open, 0)) AS BIGINT) AS Total_Open,
       CAST(sum(coalesce(Total_clicks, 0)) AS BIGINT) AS Total_clicks,
       CAST(sum(coalesce(Goal_1_Click_Through_Converted_Users, 0)) AS BIGINT) AS CTCR
FROM split GROUP BY Date, Week, Day
