-- The captured topic parsed by the fixed message schema as the `trips` relation,
-- keyed by topic_partition and message_offset; `obj` keeps each message's parse state.
raw AS (
  SELECT topic_partition, message_offset, broker_ts AS kafka_timestamp, payload,
    try(decode(payload)) AS j
  FROM trip_messages
),
checked AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT'
                  AND regexp_full_match(j, '(?s)\s*\{.*\}\s*') END, false) AS ok
  FROM raw
),
obj AS (SELECT *, CASE WHEN ok THEN j END AS jv FROM checked),
trips AS (
  SELECT topic_partition, message_offset,
    CASE WHEN json_type(jv, '$.vendor_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(jv, '$.vendor_id') AS INTEGER) END AS vendor_id,
    CASE WHEN json_type(jv, '$.pickup_datetime') = 'VARCHAR' THEN json_extract_string(jv, '$.pickup_datetime') END AS pickup_datetime,
    CASE WHEN json_type(jv, '$.dropoff_datetime') = 'VARCHAR' THEN json_extract_string(jv, '$.dropoff_datetime') END AS dropoff_datetime,
    CASE WHEN json_type(jv, '$.passenger_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(jv, '$.passenger_count') AS INTEGER) END AS passenger_count,
    CASE WHEN json_type(jv, '$.trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(jv, '$.trip_distance') AS FLOAT) END AS trip_distance,
    CASE WHEN json_type(jv, '$.rate_code_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(jv, '$.rate_code_id') AS INTEGER) END AS rate_code_id,
    CASE WHEN json_type(jv, '$.store_and_fwd_flag') = 'VARCHAR' THEN json_extract_string(jv, '$.store_and_fwd_flag') END AS store_and_fwd_flag,
    CASE WHEN json_type(jv, '$.pu_location_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(jv, '$.pu_location_id') AS INTEGER) END AS pu_location_id,
    CASE WHEN json_type(jv, '$.do_location_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(jv, '$.do_location_id') AS INTEGER) END AS do_location_id,
    CASE WHEN json_type(jv, '$.payment_type') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(jv, '$.payment_type') AS INTEGER) END AS payment_type,
    CASE WHEN json_type(jv, '$.fare_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(jv, '$.fare_amount') AS FLOAT) END AS fare_amount,
    CASE WHEN json_type(jv, '$.extra') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(jv, '$.extra') AS FLOAT) END AS extra,
    CASE WHEN json_type(jv, '$.mta_tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(jv, '$.mta_tax') AS FLOAT) END AS mta_tax,
    CASE WHEN json_type(jv, '$.tip_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(jv, '$.tip_amount') AS FLOAT) END AS tip_amount,
    CASE WHEN json_type(jv, '$.tolls_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(jv, '$.tolls_amount') AS FLOAT) END AS tolls_amount,
    CASE WHEN json_type(jv, '$.improvement_surcharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(jv, '$.improvement_surcharge') AS FLOAT) END AS improvement_surcharge,
    CASE WHEN json_type(jv, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(jv, '$.total_amount') AS FLOAT) END AS total_amount,
    CASE WHEN json_type(jv, '$.congestion_surcharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(jv, '$.congestion_surcharge') AS FLOAT) END AS congestion_surcharge,
    kafka_timestamp
  FROM obj
),
