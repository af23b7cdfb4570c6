WITH filtered AS (
  SELECT * FROM service_requests
  WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND status IN ('Open', 'In Progress')
    AND created_date >= TIMESTAMP '2024-07-01 00:00:00'
    AND created_date <= TIMESTAMP '2025-07-01 00:00:00'
),
zt AS (
  SELECT incident_zip, complaint_type, count(*) AS count FROM filtered WHERE incident_zip IS NOT NULL
  GROUP BY incident_zip, complaint_type
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY incident_zip ORDER BY count DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank FROM zt
)
SELECT incident_zip, rank, complaint_type, count FROM ranked WHERE rank <= 10
