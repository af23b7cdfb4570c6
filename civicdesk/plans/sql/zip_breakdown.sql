SELECT borough, status, count(*) AS count FROM service_requests WHERE incident_zip = '11226' GROUP BY borough, status
