-- Every e-mail statistics row with its report columns; the converted-users
-- counter takes its short report name.
SELECT flow, Date, Campaign_Name, Total_Sent, Total_Open, Total_clicks,
       Goal_1_Click_Through_Converted_Users AS CTCR
FROM email_stats
