-- Per payment landing file: rows, dated rows, rows at least two days late, largest delay in days.
WITH r AS (
  SELECT source_file, CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS file_day,
         CAST(strptime(data_processamento, '%Y-%m-%dT%H:%M:%S') AS DATE) AS pday
  FROM payment_rows)
SELECT source_file, file_day, count(*) AS rows, count(pday) AS dated,
       count(*) FILTER (WHERE file_day - pday >= 2) AS late_rows,
       CAST(max(file_day - pday) AS INTEGER) AS max_days_late
FROM r GROUP BY source_file, file_day
