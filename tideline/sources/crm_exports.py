"""Deduplicate and audit files from CRM bulk export jobs.

``responses`` has one row per HTTP call: ``response_id``, which increases over time, ``job_id``,
``job_state``, ``file_number``, ``http_status`` and ``body``. A job's files are numbered from 0 and
requested until the API returns 400. An *export file* is the latest successful download of a file number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit, size, when

from tideline.functions.csv_text import split_csv_records
from tideline.operators.skew import SkewAwareLookup
from tideline.operators.versions import get_latest_rows

JOB_COMPLETE = "JobComplete"
NO_MORE_FILES = 400
THROTTLED = 429

FILE_KEY = ["job_id", "file_number"]
RESPONSE_SCHEMA = (
    "response_id bigint, job_id string, job_state string, file_number int, fetched_at timestamp_ntz, "
    "http_status int, body string"
)

_IS_DOWNLOAD = (
    f"http_status <=> 200 AND job_state = '{JOB_COMPLETE}' AND body IS NOT NULL"
)


def filter_downloads(responses: DataFrame) -> DataFrame:
    """Return the responses that are successful file downloads."""
    return responses.filter(_IS_DOWNLOAD).selectExpr(*FILE_KEY, "response_id", "body")


def export_files(responses: DataFrame) -> DataFrame:
    """Return each file's latest successful download, shuffling only duplicated files if their keys fit in memory."""
    response_counts = responses.filter("http_status = 200").groupBy(*FILE_KEY).count()
    duplicate_keys = SkewAwareLookup.stored(
        response_counts.filter("count > 1").drop("count"), FILE_KEY
    )
    files = filter_downloads(responses)
    if not duplicate_keys.rows:
        return files
    if not duplicate_keys.fits_in_memory:
        return get_latest_rows(files, FILE_KEY, ["response_id"])
    latest_files = get_latest_rows(
        duplicate_keys.join(files, "left_semi"), FILE_KEY, ["response_id"]
    )
    return duplicate_keys.join(files, "left_anti").unionByName(latest_files)


def get_complete_job_files(responses: DataFrame) -> DataFrame:
    """Return the export files of fully downloaded jobs only."""
    complete_jobs = _classify_jobs(
        responses.selectExpr("*", f"{_IS_DOWNLOAD} AS is_download")
    ).filter("verdict = 'WHOLE'")
    return SkewAwareLookup.stored(complete_jobs.select("job_id"), ["job_id"]).join(
        export_files(responses), "left_semi", like=responses
    )


def audit_jobs(responses: DataFrame) -> DataFrame:
    """Return each job's call, throttling, file and record counts, and a verdict: WHOLE, GAPS, NO_END or UNFINISHED."""
    record_count = when(
        expr(_IS_DOWNLOAD), greatest(size(split_csv_records("body")) - 1, lit(0))
    )
    # Count records before deduplicating to avoid shuffling the response bodies.
    calls = responses.select(
        "response_id",
        *FILE_KEY,
        "job_state",
        "http_status",
        record_count.alias("records"),
    ).distinct()
    classified_jobs = _classify_jobs(
        calls.selectExpr("*", "isnotnull(records) AS is_download"),
        calls="count(*)",
        throttled_calls=f"count_if(http_status = {THROTTLED})",
        records_count="coalesce(max_by(records, IF(is_download, response_id, NULL)), 0)",
    )
    return classified_jobs.select(
        "job_id",
        "calls",
        "throttled_calls",
        "export_files",
        "records_count",
        "end_number",
        "verdict",
    )


def _classify_jobs(responses: DataFrame, **aggregates: str) -> DataFrame:
    """Classify each job by completeness. ``aggregates`` are SQL expressions computed per file, then summed per job."""
    files = responses.groupBy(*FILE_KEY).agg(
        expr("bool_or(is_download) AS downloaded"),
        expr(f"bool_or(http_status <=> {NO_MORE_FILES}) AS is_end"),
        expr(f"bool_or(job_state = '{JOB_COMPLETE}') AS finished"),
        *[expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()],
    )
    jobs = files.groupBy("job_id").agg(
        expr("count_if(downloaded) AS export_files"),
        expr("min(file_number) FILTER (WHERE downloaded) AS first_number"),
        expr("max(file_number) FILTER (WHERE downloaded) AS last_number"),
        expr("min(file_number) FILTER (WHERE is_end) AS end_number"),
        expr("bool_or(finished) AS finished"),
        *[expr(f"sum({name}) AS {name}") for name in aggregates],
    )
    in_range = "export_files = 0 OR (first_number = 0 AND last_number < end_number)"
    return jobs.selectExpr(
        "*",
        "CASE WHEN NOT finished THEN 'UNFINISHED' WHEN end_number IS NULL THEN 'NO_END' "
        f"WHEN export_files = greatest(end_number, 0) AND ({in_range}) THEN 'WHOLE' ELSE 'GAPS' END AS verdict",
    )
