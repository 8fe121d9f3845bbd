"""Jobs with a plain SQL statement of their result, compared on DuckDB over the same tables."""

import pytest

from folders import tables
from sigmatrack.plans import ingest, ingest_sql
from sigmatrack.plans import tracking as trk
from sigmatrack.plans import tracking_sql
from oracle import assert_matches

CASES = [
    (ingest.read_kafka_job, ingest_sql.TOPIC_LINES_SQL, ("partition", "seq")),
    (ingest.decode_payload_job, ingest_sql.DECODED_MESSAGES_SQL, ("topic", "partition", "offset")),
    (ingest.retried_messages_job, ingest_sql.RETRIED_MESSAGES_SQL, ("track_key", "value")),
    (ingest.with_sensor_type_job, ingest_sql.SENSOR_TAG_SQL, ("partition", "seq")),
    (ingest.with_timestamp_job, ingest_sql.LINE_TIMESTAMP_SQL, ("partition", "seq")),
    (ingest.with_measurement_job, ingest_sql.LINE_MEASUREMENT_SQL, ("partition", "seq")),
    (ingest.with_ground_truth_job, ingest_sql.LINE_GROUND_TRUTH_SQL, ("partition", "seq")),
    (ingest.with_lidar_job, ingest_sql.LIDAR_READING_SQL, ("partition", "seq")),
    (ingest.with_radar_job, ingest_sql.RADAR_READING_SQL, ("partition", "seq")),
    (ingest.parse_measurements_job, ingest_sql.PARSED_LINES_SQL, ("partition", "seq")),
    (ingest.validate_measurements_job, ingest_sql.VALIDATED_LINES_SQL, ("partition", "seq")),
    (ingest.quarantine_invalid_lines_job, ingest_sql.VALID_LINES_SQL, ("partition", "seq")),
    (ingest.line_error_summary_job, ingest_sql.LINE_ERRORS_SQL, ("source", "error")),
    (ingest.read_sensor_log_job, ingest_sql.LOG_LINES_SQL, ("track_key", "seq")),
    (ingest.duplicate_recordings_job, ingest_sql.DUPLICATE_FILES_SQL, ("path",)),
    (trk.to_cartesian_job, tracking_sql.MEASURED_POSITION_SQL, ("track_id", "seq")),
    (trk.with_time_delta_job, tracking_sql.TIME_STEP_SQL, ("track_id", "seq")),
    (trk.out_of_order_readings_job, tracking_sql.LATE_READINGS_SQL, ("track_id", "seq")),
    (trk.reading_cadence_summary_job, tracking_sql.READING_CADENCE_SQL, ("track_id",)),
    (trk.init_tracks_job, tracking_sql.FIRST_STATE_SQL, ("track_id",)),
    (trk.measurement_accuracy_rmse_job, tracking_sql.SENSOR_ERROR_SQL, ("track_id", "sensor_type")),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql, key):
    folder = tables(scale)
    assert_matches(job(spark, folder), folder, sql, key)
