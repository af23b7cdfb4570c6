WITH filtered AS (
  SELECT * FROM service_requests
  WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND status IN ('Open', 'In Progress')
    AND created_date >= TIMESTAMP '2024-07-01 00:00:00'
    AND created_date <= TIMESTAMP '2025-07-01 00:00:00'
),
top AS (
  SELECT agency_name, count(*) AS count FROM filtered WHERE agency_name IS NOT NULL
  GROUP BY agency_name ORDER BY count DESC, agency_name ASC LIMIT 10
)
SELECT agency_name, count, CAST(count AS DOUBLE) / CAST(sum(count) OVER () AS DOUBLE) AS share FROM top
