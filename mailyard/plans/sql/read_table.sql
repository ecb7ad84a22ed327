-- E-mail statistics of flow 'cart_to_payment' as stored, without the flow column.
SELECT Date, Campaign_Name, Total_Sent, Total_Open, Total_clicks, Goal_1_Click_Through_Converted_Users
FROM email_stats WHERE flow = 'cart_to_payment'
