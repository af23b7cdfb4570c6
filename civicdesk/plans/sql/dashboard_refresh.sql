WITH matched AS (
  SELECT f.filter_id, f.zip, r.* FROM dashboard_filters f JOIN service_requests r ON
    (len(f.boroughs) = 0 OR list_contains(f.boroughs, r.borough))
    AND (len(f.statuses) = 0 OR list_contains(f.statuses, r.status))
    AND (f.date_from IS NULL OR f.date_to IS NULL OR (
      r.created_date >= CAST(f.date_from AS TIMESTAMP)
      AND CASE WHEN coalesce(f.whole_end_day, false) THEN r.created_date < CAST(f.date_to AS TIMESTAMP) + INTERVAL 1 DAY
               ELSE r.created_date <= CAST(f.date_to AS TIMESTAMP) END))
),
zip_boroughs AS (
  SELECT *, row_number() OVER (PARTITION BY filter_id, incident_zip ORDER BY n DESC, borough) AS place,
    CAST(sum(n) OVER (PARTITION BY filter_id, incident_zip) AS BIGINT) AS cnt
  FROM (SELECT filter_id, incident_zip, borough, count(*) AS n FROM matched
    WHERE incident_zip IS NOT NULL AND borough IS NOT NULL GROUP BY ALL)
)
SELECT f.filter_id, 'total_complaints' AS panel, CAST(NULL AS VARCHAR) AS item, CAST(NULL AS VARCHAR) AS detail,
  count(m.filter_id) AS count, CAST(NULL AS BIGINT) AS days
FROM dashboard_filters f LEFT JOIN matched m ON m.filter_id = f.filter_id GROUP BY f.filter_id
UNION ALL
SELECT filter_id, 'top_complaint_types' AS panel, complaint_type AS item, NULL AS detail, cnt AS count, NULL AS days FROM (
  SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY cnt DESC, complaint_type ASC NULLS LAST) AS rn FROM (SELECT filter_id, complaint_type, count(*) AS cnt FROM matched WHERE true GROUP BY ALL)) WHERE rn <= 15
UNION ALL
SELECT filter_id, 'top_agencies' AS panel, agency_name AS item, NULL AS detail, cnt AS count, NULL AS days FROM (
  SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY cnt DESC, agency_name ASC NULLS LAST) AS rn FROM (SELECT filter_id, agency_name, count(*) AS cnt FROM matched WHERE agency_name IS NOT NULL GROUP BY ALL)) WHERE rn <= 10
UNION ALL
SELECT filter_id, 'borough_counts', borough, NULL, count(*), NULL FROM matched WHERE borough IS NOT NULL GROUP BY filter_id, borough
UNION ALL
SELECT filter_id, 'top_zips_labeled' AS panel, incident_zip AS item, borough AS detail, cnt AS count, NULL AS days FROM (
  SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY cnt DESC, incident_zip ASC NULLS LAST) AS rn FROM (SELECT * FROM zip_boroughs WHERE place = 1)) WHERE rn <= 15
UNION ALL
SELECT filter_id, 'zip_detail' AS panel, complaint_type AS item, NULL AS detail, cnt AS count, NULL AS days FROM (
  SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY cnt DESC, complaint_type ASC NULLS LAST) AS rn FROM (SELECT filter_id, complaint_type, count(*) AS cnt FROM matched WHERE incident_zip = zip AND zip <> '' GROUP BY ALL)) WHERE rn <= 10
UNION ALL
SELECT filter_id, 'repeat_addresses' AS panel, incident_address AS item, complaint_type AS detail, cnt AS count, days AS days FROM (
  SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY cnt DESC, incident_address ASC NULLS LAST, complaint_type ASC NULLS LAST) AS rn FROM (SELECT filter_id, incident_address, complaint_type, count(*) AS cnt, count(DISTINCT CAST(created_date AS DATE)) AS days FROM matched WHERE incident_address IS NOT NULL GROUP BY ALL HAVING count(*) > 3)) WHERE rn <= 20
UNION ALL
SELECT filter_id, 'daily_status_counts', strftime(created_date, '%Y-%m-%d'), status, count(*), NULL FROM matched GROUP BY ALL
UNION ALL
SELECT filter_id, 'geo_density_grid', CAST(CAST(floor(latitude * 100) AS BIGINT) AS VARCHAR), CAST(CAST(floor(longitude * 100) AS BIGINT) AS VARCHAR), count(*), NULL
FROM matched WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL
