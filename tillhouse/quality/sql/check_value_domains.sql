SELECT table_name, file_id, line_no, column_name, raw_value,
       CASE WHEN fits THEN 'date' WHEN max_length IS NULL THEN 'type' ELSE 'length' END AS rule
FROM cells
WHERE NOT fits
   OR suffix(column_name, '_date') AND raw_value IS NOT NULL AND (
          NOT regexp_full_match(raw_value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
          OR raw_value LIKE '0000%'
          OR try_cast(raw_value AS DATE) IS NULL
      )
