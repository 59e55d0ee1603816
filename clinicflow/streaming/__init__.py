"""Streaming jobs: detail ingest, live settlement states, latest readings, daily takings,
hourly attendance and cohort entry."""

from clinicflow.streaming.jobs import (
    StreamRun,
    bill_transaction_stream_ingest,
    cohort_entry_stream,
    daily_takings_now,
    daily_takings_stream,
    hourly_attendance_now,
    hourly_attendance_stream,
    latest_reading_stream,
    latest_readings_now,
    publish_current,
    settlement_state_stream,
    settlement_states_now,
    start_cohort_entry,
    start_detail_ingest,
    start_visits,
    start_weights,
)

__all__ = [
    "StreamRun", "bill_transaction_stream_ingest", "settlement_state_stream",
    "latest_reading_stream", "daily_takings_stream", "hourly_attendance_stream",
    "cohort_entry_stream", "start_detail_ingest", "start_weights", "start_visits",
    "start_cohort_entry", "settlement_states_now", "latest_readings_now", "daily_takings_now",
    "hourly_attendance_now", "publish_current",
]
