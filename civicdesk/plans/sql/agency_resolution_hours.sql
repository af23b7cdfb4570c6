WITH closed AS (
  SELECT DISTINCT unique_key, agency, complaint_type, created_date, closed_date
  FROM service_requests
  WHERE closed_date >= created_date
)
SELECT agency, complaint_type, count(*) AS closed_requests,
  avg(date_diff('microsecond', created_date, closed_date) / 3.6e9) AS mean_hours,
  quantile_cont(date_diff('microsecond', created_date, closed_date) / 3.6e9, 0.5) AS median_hours
FROM closed
GROUP BY agency, complaint_type
