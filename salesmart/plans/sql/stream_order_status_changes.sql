-- Orders that enter each status per day, by the versions of each order in their order in time.
WITH versions AS (
  SELECT *, lag(status) OVER by_time AS before, row_number() OVER by_time AS n
  FROM (SELECT DISTINCT order_id, modified_at, status FROM order_headers)
  WINDOW by_time AS (PARTITION BY order_id ORDER BY modified_at))
SELECT CAST(modified_at AS DATE) AS change_day, status, count(DISTINCT order_id) AS orders
FROM versions WHERE n = 1 OR status IS DISTINCT FROM before GROUP BY ALL
