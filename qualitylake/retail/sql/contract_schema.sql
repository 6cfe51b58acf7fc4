SELECT entity, column_name, CAST(position AS INTEGER) AS position,
       CASE data_type WHEN 'string' THEN 'string' WHEN 'integer' THEN 'bigint' WHEN 'float' THEN 'double'
                      WHEN 'boolean' THEN 'boolean' WHEN 'date' THEN 'date' WHEN 'datetime' THEN 'timestamp_ntz' END AS spark_type,
       NOT nullable AS required, is_primary_key AS primary_key,
       CASE WHEN references_entity IS NOT NULL THEN references_entity || '.' || references_column END AS "references"
FROM column_contracts
