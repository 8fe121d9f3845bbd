"""Plain SQL statements of what the table jobs in ``tracking`` return, where SQL can state it.

They run on DuckDB over the same Parquet tables, registered as views under
their table names; the tests compare each job with its statement. The filter
itself has no statement here: it is checked against a brute-force filter.
"""

_DISTINCT_READINGS = """
readings_once AS (
  SELECT DISTINCT ON (track_id, seq) * FROM readings
)
"""

# Measured position of every reading in metres.
MEASURED_POSITION_SQL = f"""
WITH {_DISTINCT_READINGS}
SELECT track_id, seq, sensor_type,
  CASE WHEN sensor_type = 'R' THEN raw_measurements[1] * cos(raw_measurements[2]) ELSE raw_measurements[1] END AS p1,
  CASE WHEN sensor_type = 'R' THEN raw_measurements[1] * sin(raw_measurements[2]) ELSE raw_measurements[2] END AS p2
FROM readings_once
"""

# Seconds since each track's previous reading.
TIME_STEP_SQL = f"""
WITH {_DISTINCT_READINGS}
SELECT track_id, seq, timestamp_us,
  (timestamp_us - lag(timestamp_us) OVER (PARTITION BY track_id ORDER BY seq)) / 1e6 AS dt_s
FROM readings_once
"""

# Readings older than their predecessor.
LATE_READINGS_SQL = f"""
WITH {_DISTINCT_READINGS}, stepped AS (
  SELECT track_id, seq, timestamp_us,
    lag(seq) OVER (PARTITION BY track_id ORDER BY seq) AS prev_seq,
    lag(timestamp_us) OVER (PARTITION BY track_id ORDER BY seq) AS prev_timestamp_us
  FROM readings_once
)
SELECT *, (timestamp_us - prev_timestamp_us) / 1e6 AS dt_s FROM stepped WHERE timestamp_us < prev_timestamp_us
"""

# Per track reading counts and timing health.
READING_CADENCE_SQL = f"""
WITH {_DISTINCT_READINGS}, stepped AS (
  SELECT *, (timestamp_us - lag(timestamp_us) OVER (PARTITION BY track_id ORDER BY seq)) / 1e6 AS dt_s
  FROM readings_once
)
SELECT track_id, count(*) AS n_readings,
  count(*) FILTER (WHERE sensor_type = 'L') AS n_lidar, count(*) FILTER (WHERE sensor_type = 'R') AS n_radar,
  min(timestamp_us) AS first_ts_us, max(timestamp_us) AS last_ts_us,
  count(*) FILTER (WHERE dt_s = 0) AS n_tied, count(*) FILTER (WHERE dt_s < 0) AS n_backward,
  max(dt_s) AS max_gap_s
FROM stepped GROUP BY track_id
"""

# The initial filter state of every track, from its lowest-seq reading.
FIRST_STATE_SQL = """
WITH firsts AS (
  SELECT track_id, arg_min(seq, seq) AS seq, arg_min(timestamp_us, seq) AS timestamp_us,
         arg_min(sensor_type, seq) AS sensor_type, arg_min(raw_measurements, seq) AS z
  FROM readings GROUP BY track_id
)
SELECT track_id, seq, timestamp_us,
  CASE WHEN sensor_type = 'R' THEN [z[1] * cos(z[2]), z[1] * sin(z[2]), z[3], z[2], 0.0]
       ELSE [z[1], z[2], 0.0, 0.0, 0.0] END AS x,
  [1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0,
   0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0] AS cov
FROM firsts
"""

# Raw sensor error against ground truth, per track and sensor.
SENSOR_ERROR_SQL = f"""
WITH {_DISTINCT_READINGS}, measured AS (
  SELECT track_id, sensor_type, ground_truth.px AS gx, ground_truth.py AS gy,
    CASE WHEN sensor_type = 'R' THEN raw_measurements[1] * cos(raw_measurements[2]) ELSE raw_measurements[1] END AS p1,
    CASE WHEN sensor_type = 'R' THEN raw_measurements[1] * sin(raw_measurements[2]) ELSE raw_measurements[2] END AS p2
  FROM readings_once WHERE ground_truth.px IS NOT NULL AND ground_truth.py IS NOT NULL
)
SELECT track_id, sensor_type, count(*) AS n, sqrt(avg((p1 - gx) ^ 2)) AS rmse_px, sqrt(avg((p2 - gy) ^ 2)) AS rmse_py
FROM measured GROUP BY track_id, sensor_type
"""
