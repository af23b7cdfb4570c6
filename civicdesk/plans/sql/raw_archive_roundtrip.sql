WITH resolved AS (
  SELECT run_id, requested_at,
    (test_end_date IS NULL OR test_end_date = '') AS unpinned,
    CASE WHEN regexp_full_match(test_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(test_end_date AS DATE) END AS pinned_day,
    coalesce(force_initial_load, false) AS force,
    CAST(coalesce(max_records, 10000) AS INTEGER) AS max_records,
    CAST(coalesce(initial_lookback_days, 365) AS INTEGER) AS lookback_days
  FROM run_requests
),
run_params AS (
  SELECT run_id, requested_at, force, max_records, lookback_days,
    (unpinned OR pinned_day IS NOT NULL) AS valid,
    CASE WHEN unpinned THEN requested_at
         WHEN pinned_day IS NOT NULL THEN CAST(pinned_day AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND END AS run_time
  FROM resolved
)
SELECT coalesce(CAST(p.run_time AS DATE), CAST(r.fetched_at AS DATE)) AS run_date, r.run_id, r.record
FROM raw_records r LEFT JOIN run_params p ON p.run_id = r.run_id
