"""Explicit schemas for the input tables. Readers always apply these instead of inferring a schema."""

POSTS = (
    "post_id BIGINT, content STRING, post_timestamp BIGINT, sentiment INT, language STRING, nick STRING, "
    "stored_ms BIGINT"
)
TERMS = "term STRING"
TERM_RESULTS = (
    "term STRING, start_timestamp TIMESTAMP, stop_timestamp TIMESTAMP, processed_posts BIGINT, "
    "total_relevance DOUBLE, result DOUBLE"
)
REPORT_REQUESTS = (
    "request_id BIGINT, job_id STRING, search_query STRING, language STRING, start_timestamp BIGINT, "
    "stop_timestamp BIGINT, window_size BIGINT, job_tag STRING, exec_mode INT"
)
REPORTS = (
    "job_id STRING, search_query STRING, start_timestamp TIMESTAMP, stop_timestamp TIMESTAMP, result STRING, "
    "job_tag STRING"
)
QUERY_FREQUENCY = "term STRING, times BIGINT"
SEARCH_LOG = "search_id BIGINT, asked_at TIMESTAMP, search_query STRING, job_tag STRING"
SCORE_UPDATES = "post_id BIGINT, sentiment INT, scored_ms BIGINT"
POST_CELLS = "post_id BIGINT, cell_family STRING, qualifier STRING, written_ms BIGINT, cell_value BINARY"
POST_LINES = "line_id BIGINT, raw_line STRING"
AUTHORS = "nick STRING, relevance DOUBLE"

SCHEMA_BY_TABLE = {
    "posts": POSTS,
    "terms": TERMS,
    "term_results": TERM_RESULTS,
    "report_requests": REPORT_REQUESTS,
    "reports": REPORTS,
    "query_frequency": QUERY_FREQUENCY,
    "search_log": SEARCH_LOG,
    "score_updates": SCORE_UPDATES,
    "post_cells": POST_CELLS,
    "post_lines": POST_LINES,
    "authors": AUTHORS,
}
