SELECT CAST(year(created_date) AS INTEGER) AS year, CAST(month(created_date) AS INTEGER) AS month,
  complaint_type, count(*) AS count
FROM service_requests GROUP BY 1, 2, 3
