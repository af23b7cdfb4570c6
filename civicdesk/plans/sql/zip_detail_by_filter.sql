WITH matched AS (
  SELECT f.filter_id, r.complaint_type
  FROM dashboard_filters f JOIN service_requests r ON
    f.zip IS NOT NULL AND f.zip <> '' AND r.incident_zip = f.zip
    AND (len(f.boroughs) = 0 OR list_contains(f.boroughs, r.borough))
    AND (len(f.statuses) = 0 OR list_contains(f.statuses, r.status))
    AND (f.date_from IS NULL OR f.date_to IS NULL OR (
      r.created_date >= CAST(f.date_from AS TIMESTAMP)
      AND CASE WHEN coalesce(f.whole_end_day, false) THEN r.created_date < CAST(f.date_to AS TIMESTAMP) + INTERVAL 1 DAY
               ELSE r.created_date <= CAST(f.date_to AS TIMESTAMP) END))
),
counts AS (
  SELECT filter_id, complaint_type, count(*) AS count FROM matched GROUP BY filter_id, complaint_type
),
ranked AS (
  SELECT filter_id, CAST(row_number() OVER (PARTITION BY filter_id ORDER BY count DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank,
    complaint_type, count
  FROM counts
)
SELECT filter_id, rank, complaint_type, count FROM ranked WHERE rank <= 10
