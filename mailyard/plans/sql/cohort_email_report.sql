-- Cohort e-mail report in long form: one row per Date, Week and report column
-- (totals and day-label cells, absent cells 0) with its position.
WITH base AS (
    SELECT Date, Campaign_Name AS name, coalesce(Total_Sent, 0) AS v1, coalesce(Total_Open, 0) AS v2, coalesce(Total_clicks, 0) AS v3, coalesce(Goal_1_Click_Through_Converted_Users, 0) AS v4
    FROM email_stats
    WHERE flow = 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL
      AND length(Campaign_Name) - length(replace(Campaign_Name, ':', '')) = 1
      AND length(split_part(Campaign_Name, ':', 2)) - length(replace(split_part(Campaign_Name, ':', 2), '&', '')) = 1
),
split AS (
    SELECT Date, split_part(split_part(name, ':', 2), '&', 1) AS Week,
           replace(split_part(split_part(name, ':', 2), '&', 2), ' ', '') AS label, v1, v2, v3, v4
    FROM base
),
cells AS (
    SELECT Date, Week, label, CAST(sum(v1) AS BIGINT) AS m1, CAST(sum(v2) AS BIGINT) AS m2, CAST(sum(v3) AS BIGINT) AS m3, CAST(sum(v4) AS BIGINT) AS m4
    FROM split GROUP BY Date, Week, label
),
labels AS (SELECT DISTINCT label FROM cells),
n AS (SELECT count(*) AS n FROM labels),
blocks AS (SELECT * FROM (VALUES (1, 'Total_Sent', 'Sent_Total'), (2, 'Total_Open', 'Open_Total'), (3, 'Total_clicks', 'Clicks_Total'), (4, 'CTCR', 'CTR_Total')) b(block, prefix, total)),
cellcols AS (
    SELECT b.block, l.label, b.prefix || '_' || l.label AS raw,
           (b.block - 1) * (n.n + 1) + 1
             + row_number() OVER (PARTITION BY b.block ORDER BY b.prefix || '_' || l.label COLLATE "binary") AS position
    FROM blocks b CROSS JOIN labels l CROSS JOIN n
),
cleaned AS (
    SELECT *, replace(replace(replace(replace(raw, ': ', '_'), ':', '_'), '-', '_'), ' ', '_') AS clean FROM cellcols
),
named AS (
    SELECT block, label, position,
           CASE WHEN rn = 1 THEN clean ELSE clean || '_' || CAST(rn AS VARCHAR) END AS "column"
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(clean) ORDER BY position) AS rn FROM cleaned)
),
rowkeys AS (SELECT DISTINCT Date, Week FROM cells),
totals AS (SELECT Date, Week, CAST(sum(m1) AS BIGINT) AS t1, CAST(sum(m2) AS BIGINT) AS t2, CAST(sum(m3) AS BIGINT) AS t3, CAST(sum(m4) AS BIGINT) AS t4 FROM cells GROUP BY Date, Week)
SELECT k.Date, k.Week, c."column", CAST(c.position AS INTEGER) AS position,
       coalesce(CASE c.block WHEN 1 THEN x.m1 WHEN 2 THEN x.m2 WHEN 3 THEN x.m3 WHEN 4 THEN x.m4 END, 0) AS value
FROM rowkeys k CROSS JOIN named c LEFT JOIN cells x ON x.Date = k.Date AND x.Week = k.Week AND x.label = c.label
UNION ALL
SELECT t.Date, t.Week, b.total, CAST((b.block - 1) * (n.n + 1) + 1 AS INTEGER), CASE b.block WHEN 1 THEN t.t1 WHEN 2 THEN t.t2 WHEN 3 THEN t.t3 WHEN 4 THEN t.t4 END
FROM totals t CROSS JOIN blocks b CROSS JOIN n
