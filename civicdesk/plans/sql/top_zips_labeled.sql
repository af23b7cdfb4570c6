WITH filtered AS (
  SELECT * FROM service_requests
  WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
    AND status IN ('Open', 'In Progress')
    AND created_date >= TIMESTAMP '2024-07-01 00:00:00'
    AND created_date <= TIMESTAMP '2025-07-01 00:00:00'
),
zb AS (
  SELECT incident_zip, borough, count(*) AS cnt FROM filtered
  WHERE incident_zip IS NOT NULL AND borough IS NOT NULL GROUP BY incident_zip, borough
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY incident_zip ORDER BY cnt DESC, borough ASC) AS rn,
    CAST(sum(cnt) OVER (PARTITION BY incident_zip) AS BIGINT) AS zip_total,
    count(*) OVER (PARTITION BY incident_zip) AS boroughs
  FROM zb
)
SELECT incident_zip, zip_total AS count, borough AS primary_borough,
  incident_zip || ' (' || borough || ')' AS zip_borough
FROM ranked WHERE rn = 1 ORDER BY count DESC, incident_zip ASC LIMIT 15
