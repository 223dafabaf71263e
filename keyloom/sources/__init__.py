"""Readers for the message log and the side tables, with fixed schemas."""

from keyloom.sources.log import (
    LOG_SCHEMA,
    dedup_records,
    read_log,
    read_log_stream,
    topic_records,
)
from keyloom.sources.tables import (
    COURSE_SCHEMA,
    FACT_SCHEMA,
    OFFSET_SCHEMA,
    REQUEST_SCHEMA,
    read_courses,
    read_facts,
    read_offsets,
    read_requests,
)

__all__ = [
    "LOG_SCHEMA", "dedup_records", "read_log", "read_log_stream", "topic_records",
    "COURSE_SCHEMA", "FACT_SCHEMA", "OFFSET_SCHEMA", "REQUEST_SCHEMA",
    "read_courses", "read_facts", "read_offsets", "read_requests",
]
