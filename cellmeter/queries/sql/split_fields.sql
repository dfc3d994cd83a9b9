SELECT entry_id, (generate_subscripts(fields, 1) - 1)::INTEGER AS field_no, unnest(fields) AS field
FROM log_split
