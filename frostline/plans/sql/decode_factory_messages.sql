-- Factory records decoded with the fixed factory schema.
WITH factory_rec AS (
  SELECT msg_partition, msg_offset, any_value(msg_time) AS msg_time, any_value(msg_key) AS msg_key,
         any_value(value) AS value
  FROM factory_feed GROUP BY msg_partition, msg_offset
), factory_obj AS (
  SELECT *, CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
                 THEN try(decode(value)) END AS o
  FROM factory_rec
), factory_raw AS (
  SELECT msg_partition, msg_offset, msg_time, value, o,
    CASE WHEN json_type(o, '$.factory_id') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.factory_id') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.factory_id') AS INTEGER) END AS factory_id,
    CASE WHEN json_type(o, '$.vaccine_id_1') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.vaccine_id_1') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.vaccine_id_1') AS INTEGER) END AS vaccine_id_1,
    CASE WHEN json_type(o, '$.quantity_id_1') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.quantity_id_1') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.quantity_id_1') AS INTEGER) END AS quantity_id_1,
    CASE WHEN json_type(o, '$.batch_id_1') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.batch_id_1') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.batch_id_1') AS INTEGER) END AS batch_id_1,
    CASE WHEN json_type(o, '$.vaccine_id_2') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.vaccine_id_2') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.vaccine_id_2') AS INTEGER) END AS vaccine_id_2,
    CASE WHEN json_type(o, '$.quantity_id_2') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.quantity_id_2') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.quantity_id_2') AS INTEGER) END AS quantity_id_2,
    CASE WHEN json_type(o, '$.batch_id_2') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.batch_id_2') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.batch_id_2') AS INTEGER) END AS batch_id_2,
    CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp') END AS timestamp
  FROM factory_obj
), factory AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts FROM factory_raw
)
SELECT msg_partition, msg_offset, msg_time, factory_id, vaccine_id_1, quantity_id_1, batch_id_1, vaccine_id_2, quantity_id_2, batch_id_2, timestamp, ts FROM factory
