WITH tidy AS (
  SELECT
    unique_key,
    created_date,
    closed_date,
    nullif(nullif(trim(regexp_replace(agency, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS agency,
    nullif(nullif(trim(regexp_replace(agency_name, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS agency_name,
    nullif(nullif(trim(regexp_replace(complaint_type, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS complaint_type,
    nullif(nullif(trim(regexp_replace(descriptor, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS descriptor,
    nullif(nullif(trim(regexp_replace(incident_zip, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS incident_zip,
    nullif(nullif(trim(regexp_replace(incident_address, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS incident_address,
    nullif(nullif(trim(regexp_replace(street_name, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS street_name,
    nullif(nullif(trim(regexp_replace(address_type, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS address_type,
    nullif(nullif(trim(regexp_replace(city, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS city,
    nullif(nullif(trim(regexp_replace(facility_type, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS facility_type,
    nullif(nullif(trim(regexp_replace(status, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS status,
    resolution_description,
    resolution_action_updated_date,
    nullif(nullif(trim(regexp_replace(community_board, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS community_board,
    nullif(nullif(trim(regexp_replace(council_district, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS council_district,
    nullif(nullif(trim(regexp_replace(bbl, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS bbl,
    nullif(nullif(trim(regexp_replace(police_precinct, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS police_precinct,
    nullif(nullif(trim(regexp_replace(borough, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ''), 'N/A') AS borough,
    latitude,
    longitude,
    location
  FROM service_requests
),
zipped AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(incident_zip, '[0-9]{5}(-[0-9]{4})?') THEN nullif(left(incident_zip, 5), '00000') END AS incident_zip)
  FROM tidy
),
types AS (
  SELECT DISTINCT ON (lower(complaint_type)) lower(complaint_type) AS folded, complaint_type AS usual
  FROM (SELECT complaint_type, count(*) AS cnt FROM zipped WHERE complaint_type IS NOT NULL GROUP BY complaint_type) ORDER BY lower(complaint_type), cnt DESC, complaint_type
),
agencies AS (
  SELECT DISTINCT ON (lower(agency_name)) lower(agency_name) AS folded, agency_name AS usual
  FROM (SELECT agency_name, count(*) AS cnt FROM zipped WHERE agency_name IS NOT NULL GROUP BY agency_name) ORDER BY lower(agency_name), cnt DESC, agency_name
),
boroughs AS (
  SELECT DISTINCT ON (incident_zip) incident_zip, borough AS usual
  FROM (SELECT incident_zip, borough, count(*) AS cnt FROM zipped WHERE incident_zip IS NOT NULL AND borough <> 'Unspecified' GROUP BY ALL)
  ORDER BY incident_zip, cnt DESC, borough
)
SELECT
  z.unique_key,
  z.created_date,
  z.closed_date,
  z.agency,
  a.usual AS agency_name,
  c.usual AS complaint_type,
  z.descriptor,
  z.incident_zip,
  z.incident_address,
  z.street_name,
  z.address_type,
  z.city,
  z.facility_type,
  z.status,
  z.resolution_description,
  z.resolution_action_updated_date,
  z.community_board,
  z.council_district,
  z.bbl,
  z.police_precinct,
  CASE WHEN z.borough <> 'Unspecified' THEN z.borough ELSE b.usual END AS borough,
  CASE WHEN isfinite(z.latitude) AND isfinite(z.longitude) AND z.latitude BETWEEN 40 AND 41 THEN z.latitude END AS latitude,
  CASE WHEN isfinite(z.latitude) AND isfinite(z.longitude) AND z.latitude BETWEEN 40 AND 41 THEN z.longitude END AS longitude,
  z.location,
  strftime(z.created_date, '%Y') AS year,
  strftime(z.created_date, '%m') AS month
FROM zipped z
LEFT JOIN types c ON c.folded = lower(z.complaint_type)
LEFT JOIN agencies a ON a.folded = lower(z.agency_name)
LEFT JOIN boroughs b ON b.incident_zip = z.incident_zip
