"""Plain SQL statements of what the line jobs in ``ingest`` return.

They state the parsing and validation rules independently of the Spark
expressions and run on DuckDB over the same Parquet tables, registered as
views under their table names; the tests compare each job with its statement.
"""

# Text of a byte column: UTF-8 when valid; otherwise the escaped form with tab
# and CR restored and every other escaped byte replaced by U+FFFD.
_DECODED = (
    "CASE WHEN {c} IS NULL THEN NULL ELSE coalesce(try(decode({c})), "
    "regexp_replace(replace(replace(CAST({c} AS VARCHAR), '\\x09', chr(9)), '\\x0D', chr(13)), "
    "'\\\\x[0-9A-F][0-9A-F]', chr(65533), 'g')) END"
)

_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity)"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN coalesce(TRY_CAST({c} AS DOUBLE), 'NaN'::DOUBLE) END"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


_TRIM = "' ' || chr(13)"
_TRIM_TS = "' ' || chr(9) || chr(13)"

# Sensor-data lines of the topic, keyed and ordered.
TOPIC_LINES_SQL = f"""
SELECT {_DECODED.format(c="key")} AS track_key, "partition", "offset" AS seq, {_DECODED.format(c="value")} AS value
FROM sensor_messages WHERE topic = 'sensor-data'
"""

# Every line split into its fields, numbers parsed, and the error code.
_FIELDS = f"""
split AS (
  SELECT *, string_split(value, chr(9)) AS parts,
         CASE WHEN length(value) > 0 THEN substr(value, 1, 1) END AS t
  FROM lines
), sized AS (
  SELECT *, CASE t WHEN 'L' THEN 2 WHEN 'R' THEN 3 END AS n, len(parts) AS nf FROM split
), trimmed AS (
  SELECT *,
    trim(parts[2], {_TRIM}) AS s1, trim(parts[3], {_TRIM}) AS s2, trim(parts[4], {_TRIM}) AS s3,
    trim(parts[n + 2], {_TRIM_TS}) AS sts,
    trim(parts[n + 3], {_TRIM}) AS sg0, trim(parts[n + 4], {_TRIM}) AS sg1,
    trim(parts[n + 5], {_TRIM}) AS sg2, trim(parts[n + 6], {_TRIM}) AS sg3
  FROM sized
), parsed AS (
  SELECT *, {_num("s1")} AS v1, {_num("s2")} AS v2, {_num("s3")} AS v3, {_ts("sts")} AS ts,
    {_num("sg0")} AS g0, {_num("sg1")} AS g1, {_num("sg2")} AS g2, {_num("sg3")} AS g3
  FROM trimmed
), fields AS (
  SELECT *,
    t IN ('L', 'R') AND nf >= n + 2 AS enough,
    CASE WHEN t IN ('L', 'R') AND nf > n + 2 THEN {{'px': g0, 'py': g1, 'vx': g2, 'vy': g3}} END AS ground_truth,
    CASE
      WHEN value IS NULL OR length(value) = 0 THEN 'empty'
      WHEN t IS NULL OR t NOT IN ('L', 'R') THEN 'unknown_sensor'
      WHEN nf < n + 2 THEN 'too_few_fields'
      WHEN v1 IS NULL OR v2 IS NULL OR (t = 'R' AND v3 IS NULL) THEN 'bad_value'
      WHEN ts IS NULL THEN 'bad_timestamp'
      WHEN isnan(v1) OR isinf(v1) OR isnan(v2) OR isinf(v2) OR (t = 'R' AND (isnan(v3) OR isinf(v3))) THEN 'not_finite'
    END AS error
  FROM parsed
)
"""

_PARSED_COLUMNS = """
  track_key, "partition", seq,
  CASE WHEN t IN ('L', 'R') THEN t END AS sensor_type,
  CASE WHEN enough THEN ts END AS timestamp_us,
  CASE WHEN enough AND t = 'L' THEN [v1, v2] WHEN enough AND t = 'R' THEN [v1, v2, v3] END AS raw_measurements,
  ground_truth
"""

_TOPIC_FIELDS = f"WITH lines AS ({TOPIC_LINES_SQL}), {_FIELDS}"

# The first character of every sensor-data line.
SENSOR_TAG_SQL = f"""
WITH lines AS ({TOPIC_LINES_SQL})
SELECT "partition", seq, CASE WHEN length(value) > 0 THEN substr(value, 1, 1) END AS sensor_type FROM lines
"""

# The event time of every sensor-data line.
LINE_TIMESTAMP_SQL = f"""{_TOPIC_FIELDS}
SELECT "partition", seq, ts AS timestamp_us FROM fields
"""

# One record shape for both sensors.
LINE_MEASUREMENT_SQL = f"""{_TOPIC_FIELDS}
SELECT "partition", seq,
  CASE WHEN enough THEN {{'raw_measurements': CASE WHEN t = 'L' THEN [v1, v2] ELSE [v1, v2, v3] END,
                         'timestamp_us': ts, 'sensor_type': t}} END AS measurement
FROM fields
"""

# The ground truth recorded with every line.
LINE_GROUND_TRUTH_SQL = f"""{_TOPIC_FIELDS}
SELECT "partition", seq, ground_truth FROM fields
"""

# Typed lidar readings.
LIDAR_READING_SQL = f"""{_TOPIC_FIELDS}
SELECT "partition", seq,
  CASE WHEN t = 'L' AND nf >= 4 THEN {{'px': v1, 'py': v2, 'timestamp': ts}} END AS lidar
FROM fields
"""

# Typed radar readings.
RADAR_READING_SQL = f"""{_TOPIC_FIELDS}
SELECT "partition", seq,
  CASE WHEN t = 'R' AND nf >= 5 THEN {{'rho': v1, 'theta': v2, 'rho_dot': v3, 'timestamp': ts}} END AS radar
FROM fields
"""

# Every sensor-data line in the measurements schema.
PARSED_LINES_SQL = f"""{_TOPIC_FIELDS}
SELECT {_PARSED_COLUMNS} FROM fields
"""

# Every sensor-data line in the measurements schema with its error code.
VALIDATED_LINES_SQL = f"""{_TOPIC_FIELDS}
SELECT {_PARSED_COLUMNS}, error FROM fields
"""

# The valid sensor-data lines only.
VALID_LINES_SQL = f"""{_TOPIC_FIELDS}
SELECT {_PARSED_COLUMNS} FROM fields WHERE error IS NULL
"""

# Lines by error code and source, with each code's share of its source.
LINE_ERRORS_SQL = f"""
WITH lines AS (
  SELECT 'kafka' AS source, NULL AS track_key, NULL AS "partition", NULL AS seq, value FROM ({TOPIC_LINES_SQL})
  UNION ALL
  SELECT 'logs' AS source, NULL, NULL, NULL, value FROM sensor_logs
), {_FIELDS}, counted AS (
  SELECT source, coalesce(error, 'valid') AS error, count(*) AS lines FROM fields GROUP BY ALL
)
SELECT source, error, lines, lines / sum(lines) OVER (PARTITION BY source) AS share FROM counted
"""

# Log lines keyed by file.
LOG_LINES_SQL = """
SELECT path AS track_key, line_no AS seq, value FROM sensor_logs
"""

# Files whose line count and every line are equal to another file's.
DUPLICATE_FILES_SQL = """
WITH files AS (
  SELECT path, count(*) AS lines, list(value ORDER BY line_no) AS body
  FROM (SELECT DISTINCT path, line_no, value FROM sensor_logs) GROUP BY path
), groups AS (
  SELECT path, lines, min(path) OVER (PARTITION BY lines, body) AS group_path,
         count(*) OVER (PARTITION BY lines, body) AS members
  FROM files
)
SELECT path, group_path, lines FROM groups WHERE members > 1
"""

# Every message of both topics with key, value and topic as text.
DECODED_MESSAGES_SQL = f"""
SELECT CAST(topic AS VARCHAR) AS topic, "partition", "offset",
       {_DECODED.format(c="key")} AS key, {_DECODED.format(c="value")} AS value
FROM sensor_messages
"""

# Sensor-data messages whose key bytes and value bytes repeat.
RETRIED_MESSAGES_SQL = f"""
WITH groups AS (
  SELECT key, value, count(*) AS copies, list("offset" ORDER BY "offset") AS offsets
  FROM sensor_messages WHERE topic = 'sensor-data' AND value IS NOT NULL
  GROUP BY key, value HAVING count(*) >= 2
)
SELECT {_DECODED.format(c="key")} AS track_key, {_DECODED.format(c="value")} AS value, copies, offsets FROM groups
"""
