-- Every month looks at all requests afresh.
WITH requests AS (
  SELECT unique_key, min(created_date) AS created, max(closed_date) AS closed, min(agency) AS agency
  FROM service_requests
  WHERE unique_key IS NOT NULL
  GROUP BY unique_key
), kept AS (
  SELECT * FROM requests WHERE closed IS NULL OR closed >= created
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(created)), date_trunc('month', max(created)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM kept
)
SELECT
  agency,
  month,
  count(*) FILTER (WHERE created >= month) AS opened,
  count(*) FILTER (WHERE closed >= month AND closed < month + INTERVAL 1 MONTH) AS closed,
  count(*) FILTER (WHERE closed IS NULL OR closed >= month + INTERVAL 1 MONTH) AS open_at_end,
  min(created) FILTER (WHERE closed IS NULL OR closed >= month + INTERVAL 1 MONTH) AS oldest_open
FROM months
JOIN kept ON created < month + INTERVAL 1 MONTH
GROUP BY agency, month
