WITH kinds AS (
  SELECT run_id,
    CASE WHEN NOT json_valid(record) OR json_type(record) <> 'OBJECT' THEN 'absent'
         WHEN NOT json_exists(record, '$.location') THEN 'absent'
         ELSE CASE json_type(record, '$.location')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END
    END AS shape
  FROM raw_records
)
SELECT run_id, shape, count(*) AS rows FROM kinds GROUP BY run_id, shape
