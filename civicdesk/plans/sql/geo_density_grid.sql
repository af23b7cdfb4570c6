WITH filtered AS (
  SELECT * FROM service_requests
  WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND status IN ('Open', 'In Progress')
    AND created_date >= TIMESTAMP '2024-07-01 00:00:00'
    AND created_date <= TIMESTAMP '2025-07-01 00:00:00'
)
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100) AS BIGINT) AS lon_cell, count(*) AS count
FROM filtered WHERE isfinite(latitude) AND isfinite(longitude)
GROUP BY 1, 2
