-- Delivered trip files: cleaned lines, each file's header, data lines named by
-- header position (a repeated name keeps the later field), typed fields with acceptance and the first failing column.
texts AS (
  SELECT source_file, line_number,
    CASE WHEN starts_with(t, '"') AND ends_with(t, '"') THEN substr(t, 2, greatest(length(t) - 2, 0)) ELSE t END
      AS text
  FROM (SELECT source_file, line_number, regexp_replace(line, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM trip_lines)
),
headers AS (
  SELECT source_file, min(line_number) AS header_line, arg_min(text, line_number) AS header
  FROM texts WHERE text <> '' GROUP BY 1
),
data_lines AS (
  SELECT t.source_file, t.line_number, t.text, h.header
  FROM texts t JOIN headers h ON h.source_file = t.source_file
  WHERE t.text <> '' AND t.line_number > h.header_line
),
named AS (
  SELECT source_file, line_number,
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'VendorID') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'VendorID') + 1] END AS "VendorID",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'tpep_pickup_datetime') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'tpep_pickup_datetime') + 1] END AS "tpep_pickup_datetime",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'tpep_dropoff_datetime') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'tpep_dropoff_datetime') + 1] END AS "tpep_dropoff_datetime",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'passenger_count') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'passenger_count') + 1] END AS "passenger_count",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'trip_distance') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'trip_distance') + 1] END AS "trip_distance",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'RatecodeID') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'RatecodeID') + 1] END AS "RatecodeID",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'store_and_fwd_flag') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'store_and_fwd_flag') + 1] END AS "store_and_fwd_flag",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'PULocationID') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'PULocationID') + 1] END AS "PULocationID",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'DOLocationID') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'DOLocationID') + 1] END AS "DOLocationID",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'payment_type') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'payment_type') + 1] END AS "payment_type",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'fare_amount') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'fare_amount') + 1] END AS "fare_amount",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'extra') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'extra') + 1] END AS "extra",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'mta_tax') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'mta_tax') + 1] END AS "mta_tax",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'tip_amount') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'tip_amount') + 1] END AS "tip_amount",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'tolls_amount') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'tolls_amount') + 1] END AS "tolls_amount",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'improvement_surcharge') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'improvement_surcharge') + 1] END AS "improvement_surcharge",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'total_amount') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'total_amount') + 1] END AS "total_amount",
    CASE WHEN list_position(list_reverse(string_split(header, chr(9))), 'congestion_surcharge') > 0
         THEN string_split(text, chr(9))[len(string_split(header, chr(9))) - list_position(list_reverse(string_split(header, chr(9))), 'congestion_surcharge') + 1] END AS "congestion_surcharge"
  FROM data_lines
),
cleaned AS (
  SELECT source_file, line_number, "congestion_surcharge" AS raw_congestion,
    regexp_replace("VendorID", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "VendorID",
    regexp_replace("tpep_pickup_datetime", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "tpep_pickup_datetime",
    regexp_replace("tpep_dropoff_datetime", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "tpep_dropoff_datetime",
    regexp_replace("passenger_count", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "passenger_count",
    regexp_replace("trip_distance", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "trip_distance",
    regexp_replace("RatecodeID", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "RatecodeID",
    regexp_replace("store_and_fwd_flag", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "store_and_fwd_flag",
    regexp_replace("PULocationID", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "PULocationID",
    regexp_replace("DOLocationID", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "DOLocationID",
    regexp_replace("payment_type", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "payment_type",
    regexp_replace("fare_amount", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "fare_amount",
    regexp_replace("extra", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "extra",
    regexp_replace("mta_tax", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "mta_tax",
    regexp_replace("tip_amount", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "tip_amount",
    regexp_replace("tolls_amount", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "tolls_amount",
    regexp_replace("improvement_surcharge", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "improvement_surcharge",
    regexp_replace("total_amount", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "total_amount",
    regexp_replace("congestion_surcharge", '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS "congestion_surcharge"
  FROM named
),
typed0 AS (
  SELECT source_file, line_number,
    CASE WHEN regexp_full_match("VendorID", '[+-]?[0-9]+(?:_[0-9]+)*') THEN TRY_CAST(replace("VendorID", '_', '') AS INTEGER) END AS vendor_id,
    "tpep_pickup_datetime" AS pickup_datetime,
    "tpep_dropoff_datetime" AS dropoff_datetime,
    CASE WHEN regexp_full_match("passenger_count", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(trunc(TRY_CAST(replace("passenger_count", '_', '') AS DOUBLE)) AS INTEGER) END AS passenger_count,
    CASE WHEN regexp_full_match("trip_distance", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(TRY_CAST(replace("trip_distance", '_', '') AS DOUBLE) AS FLOAT)
         WHEN regexp_full_match(lower("trip_distance"), '[+-]?nan') THEN 'NaN'::FLOAT
         WHEN regexp_full_match(lower("trip_distance"), '-inf(inity)?') THEN '-Infinity'::FLOAT
         WHEN regexp_full_match(lower("trip_distance"), '[+]?inf(inity)?') THEN 'Infinity'::FLOAT END AS trip_distance,
    CASE WHEN regexp_full_match("RatecodeID", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(trunc(TRY_CAST(replace("RatecodeID", '_', '') AS DOUBLE)) AS INTEGER) END AS rate_code_id,
    "store_and_fwd_flag" AS store_and_fwd_flag,
    CASE WHEN regexp_full_match("PULocationID", '[+-]?[0-9]+(?:_[0-9]+)*') THEN TRY_CAST(replace("PULocationID", '_', '') AS INTEGER) END AS pu_location_id,
    CASE WHEN regexp_full_match("DOLocationID", '[+-]?[0-9]+(?:_[0-9]+)*') THEN TRY_CAST(replace("DOLocationID", '_', '') AS INTEGER) END AS do_location_id,
    CASE WHEN regexp_full_match("payment_type", '[+-]?[0-9]+(?:_[0-9]+)*') THEN TRY_CAST(replace("payment_type", '_', '') AS INTEGER) END AS payment_type,
    CASE WHEN regexp_full_match("fare_amount", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(TRY_CAST(replace("fare_amount", '_', '') AS DOUBLE) AS FLOAT)
         WHEN regexp_full_match(lower("fare_amount"), '[+-]?nan') THEN 'NaN'::FLOAT
         WHEN regexp_full_match(lower("fare_amount"), '-inf(inity)?') THEN '-Infinity'::FLOAT
         WHEN regexp_full_match(lower("fare_amount"), '[+]?inf(inity)?') THEN 'Infinity'::FLOAT END AS fare_amount,
    CASE WHEN regexp_full_match("extra", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(TRY_CAST(replace("extra", '_', '') AS DOUBLE) AS FLOAT)
         WHEN regexp_full_match(lower("extra"), '[+-]?nan') THEN 'NaN'::FLOAT
         WHEN regexp_full_match(lower("extra"), '-inf(inity)?') THEN '-Infinity'::FLOAT
         WHEN regexp_full_match(lower("extra"), '[+]?inf(inity)?') THEN 'Infinity'::FLOAT END AS extra,
    CASE WHEN regexp_full_match("mta_tax", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(TRY_CAST(replace("mta_tax", '_', '') AS DOUBLE) AS FLOAT)
         WHEN regexp_full_match(lower("mta_tax"), '[+-]?nan') THEN 'NaN'::FLOAT
         WHEN regexp_full_match(lower("mta_tax"), '-inf(inity)?') THEN '-Infinity'::FLOAT
         WHEN regexp_full_match(lower("mta_tax"), '[+]?inf(inity)?') THEN 'Infinity'::FLOAT END AS mta_tax,
    CASE WHEN regexp_full_match("tip_amount", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(TRY_CAST(replace("tip_amount", '_', '') AS DOUBLE) AS FLOAT)
         WHEN regexp_full_match(lower("tip_amount"), '[+-]?nan') THEN 'NaN'::FLOAT
         WHEN regexp_full_match(lower("tip_amount"), '-inf(inity)?') THEN '-Infinity'::FLOAT
         WHEN regexp_full_match(lower("tip_amount"), '[+]?inf(inity)?') THEN 'Infinity'::FLOAT END AS tip_amount,
    CASE WHEN regexp_full_match("tolls_amount", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(TRY_CAST(replace("tolls_amount", '_', '') AS DOUBLE) AS FLOAT)
         WHEN regexp_full_match(lower("tolls_amount"), '[+-]?nan') THEN 'NaN'::FLOAT
         WHEN regexp_full_match(lower("tolls_amount"), '-inf(inity)?') THEN '-Infinity'::FLOAT
         WHEN regexp_full_match(lower("tolls_amount"), '[+]?inf(inity)?') THEN 'Infinity'::FLOAT END AS tolls_amount,
    CASE WHEN regexp_full_match("improvement_surcharge", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(TRY_CAST(replace("improvement_surcharge", '_', '') AS DOUBLE) AS FLOAT)
         WHEN regexp_full_match(lower("improvement_surcharge"), '[+-]?nan') THEN 'NaN'::FLOAT
         WHEN regexp_full_match(lower("improvement_surcharge"), '-inf(inity)?') THEN '-Infinity'::FLOAT
         WHEN regexp_full_match(lower("improvement_surcharge"), '[+]?inf(inity)?') THEN 'Infinity'::FLOAT END AS improvement_surcharge,
    CASE WHEN regexp_full_match("total_amount", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(TRY_CAST(replace("total_amount", '_', '') AS DOUBLE) AS FLOAT)
         WHEN regexp_full_match(lower("total_amount"), '[+-]?nan') THEN 'NaN'::FLOAT
         WHEN regexp_full_match(lower("total_amount"), '-inf(inity)?') THEN '-Infinity'::FLOAT
         WHEN regexp_full_match(lower("total_amount"), '[+]?inf(inity)?') THEN 'Infinity'::FLOAT END AS total_amount,
    CASE WHEN raw_congestion IS NULL OR raw_congestion = '' THEN 0.0::FLOAT ELSE CASE WHEN regexp_full_match("congestion_surcharge", '[+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.(?:[0-9]+(?:_[0-9]+)*)?)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+(?:_[0-9]+)*)?') THEN TRY_CAST(TRY_CAST(replace("congestion_surcharge", '_', '') AS DOUBLE) AS FLOAT)
         WHEN regexp_full_match(lower("congestion_surcharge"), '[+-]?nan') THEN 'NaN'::FLOAT
         WHEN regexp_full_match(lower("congestion_surcharge"), '-inf(inity)?') THEN '-Infinity'::FLOAT
         WHEN regexp_full_match(lower("congestion_surcharge"), '[+]?inf(inity)?') THEN 'Infinity'::FLOAT END END AS congestion_surcharge
  FROM cleaned
),
typed AS (
  SELECT *, vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND rate_code_id IS NOT NULL AND store_and_fwd_flag IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL AND extra IS NOT NULL AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL AND congestion_surcharge IS NOT NULL AS accepted,
    coalesce(CASE WHEN vendor_id IS NULL THEN 'VendorID' END, CASE WHEN pickup_datetime IS NULL THEN 'tpep_pickup_datetime' END, CASE WHEN dropoff_datetime IS NULL THEN 'tpep_dropoff_datetime' END, CASE WHEN passenger_count IS NULL THEN 'passenger_count' END, CASE WHEN trip_distance IS NULL THEN 'trip_distance' END, CASE WHEN rate_code_id IS NULL THEN 'RatecodeID' END, CASE WHEN store_and_fwd_flag IS NULL THEN 'store_and_fwd_flag' END, CASE WHEN pu_location_id IS NULL THEN 'PULocationID' END, CASE WHEN do_location_id IS NULL THEN 'DOLocationID' END, CASE WHEN payment_type IS NULL THEN 'payment_type' END, CASE WHEN fare_amount IS NULL THEN 'fare_amount' END, CASE WHEN extra IS NULL THEN 'extra' END, CASE WHEN mta_tax IS NULL THEN 'mta_tax' END, CASE WHEN tip_amount IS NULL THEN 'tip_amount' END, CASE WHEN tolls_amount IS NULL THEN 'tolls_amount' END, CASE WHEN improvement_surcharge IS NULL THEN 'improvement_surcharge' END, CASE WHEN total_amount IS NULL THEN 'total_amount' END, CASE WHEN congestion_surcharge IS NULL THEN 'congestion_surcharge' END) AS rejected_column
  FROM typed0
),
trips AS (SELECT * FROM typed WHERE accepted),
