WITH matched AS (
  SELECT f.filter_id, r.complaint_type, r.incident_zip, f.zip
  FROM dashboard_filters f JOIN service_requests r ON
    (len(f.boroughs) = 0 OR list_contains(f.boroughs, r.borough))
    AND (len(f.statuses) = 0 OR list_contains(f.statuses, r.status))
    AND (f.date_from IS NULL OR f.date_to IS NULL OR (
      r.created_date >= CAST(f.date_from AS TIMESTAMP)
      AND CASE WHEN coalesce(f.whole_end_day, false) THEN r.created_date < CAST(f.date_to AS TIMESTAMP) + INTERVAL 1 DAY
               ELSE r.created_date <= CAST(f.date_to AS TIMESTAMP) END))
),
types AS (
  SELECT filter_id, complaint_type, count(*) AS cnt FROM matched GROUP BY filter_id, complaint_type
),
top AS (
  SELECT filter_id, complaint_type, cnt,
    row_number() OVER (PARTITION BY filter_id ORDER BY cnt DESC, complaint_type ASC NULLS LAST) AS rn
  FROM types
),
totals AS (
  SELECT filter_id, count(*) AS total, count(*) FILTER (WHERE incident_zip = zip) AS zip_matches FROM matched GROUP BY filter_id
)
SELECT f.filter_id, coalesce(t.total, 0) AS total, top.complaint_type AS top_complaint_type, top.cnt AS top_count,
  CASE WHEN f.zip IS NULL OR f.zip = '' THEN NULL ELSE coalesce(t.zip_matches, 0) END AS zip_total
FROM dashboard_filters f
LEFT JOIN totals t ON t.filter_id = f.filter_id
LEFT JOIN top ON top.filter_id = f.filter_id AND top.rn = 1
