-- Already-loaded file names per ledger: one trailing carriage return removed, NULL and empty
-- lines skipped, case kept; with the SHA-256 key of each name and the lines that gave it.
SELECT ledger_name, file_name, sha256(file_name) AS file_key, count(*) AS n_lines
FROM (
    SELECT ledger_name,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS file_name
    FROM ledger_lines
) AS t
WHERE file_name IS NOT NULL AND file_name <> ''
GROUP BY ledger_name, file_name
