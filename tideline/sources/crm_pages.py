"""Parse records from paginated CRM query responses.

``responses`` has one row per HTTP call: ``response_id``, which increases over time, ``query_id``,
``request_url``, ``http_status`` and ``body``. Calls can fail, be truncated or be retried, so a
*page* is the latest valid response for a query and URL.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tideline.functions.columns import quote_identifier
from tideline.functions.json_text import (
    as_integer,
    as_text,
    parse_object,
    iter_raw_elements,
    extract_raw_fields,
)
from tideline.operators.chains import walk_chains
from tideline.operators.versions import get_latest_rows
from tideline.session import register_pickle_by_value
from tideline.storage import materialize

FIRST_PAGE_PATH = "/queryAll"

RESPONSE_SCHEMA = "response_id bigint, query_id bigint, request_url string, fetched_at timestamp_ntz, http_status int, body string"

DECODE_BATCH_SIZE = 32

_NESTED_TYPES = {dict, list}


def read_pages(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per page with ``done``, ``next_url``, ``total_size`` and ``records`` (``fields`` as strings)."""
    return _get_latest_pages(_decode_responses(responses, fields))


def explode_page_records(
    pages: DataFrame, passthrough_columns: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Return one row per record with the passthrough columns, a 1-based ``record_position`` and the record's fields."""
    records = pages.selectExpr(
        *passthrough_columns, "posexplode(records) AS (_index, _record)"
    )
    return records.selectExpr(
        *passthrough_columns, "_index + 1 AS record_position", "_record.*"
    )


def get_complete_query_pages(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the pages of complete pagination chains, with their ``page_number``.

    Bodies are decoded once. Chains are traversed using only the page links, then the records are joined back.
    """
    pages = materialize(read_pages(responses, fields))
    visited = walk_chains(
        _select_page_links(pages, "response_id"), FIRST_PAGE_PATH, reaching="done"
    )
    return pages.join(
        visited.selectExpr("response_id", "int(step) AS page_number"), "response_id"
    )


def audit_pagination(responses: DataFrame) -> DataFrame:
    """Classify each query's pagination as COMPLETE, LOOP or BROKEN, with visited and unreachable counts."""
    record_counts = _decode_responses(responses, ["Id"]).withColumn(
        "records", size("records")
    )
    links = materialize(
        _select_page_links(_get_latest_pages(record_counts), "records", "total_size")
    )
    visited = walk_chains(links, FIRST_PAGE_PATH)
    chain_stats = visited.groupBy("chain").agg(
        expr("count(*) AS pages_visited"),
        expr("sum(records) AS records_visited"),
        expr("bool_or(done) AS complete"),
        expr("min_by(total_size, step) AS total_size"),
        expr("max_by(next, step) AS node"),
    )
    # If traversal stopped even though the next page exists, that page was already visited: a cycle.
    chain_stats = chain_stats.join(
        links.selectExpr("chain", "node", "true AS looped"), ["chain", "node"], "left"
    )
    queries = responses.selectExpr("query_id AS chain", "0L AS pages").union(
        links.selectExpr("chain", "1L")
    )
    return (
        queries.groupBy("chain")
        .agg(expr("sum(pages) AS pages"))
        .join(chain_stats, "chain", "left")
        .selectExpr(
            "chain AS query_id",
            "CASE WHEN complete THEN 'COMPLETE' WHEN looped THEN 'LOOP' ELSE 'BROKEN' END AS outcome",
            "coalesce(pages_visited, 0) AS pages_visited",
            "coalesce(records_visited, 0) AS records_visited",
            "pages - coalesce(pages_visited, 0) AS stray_pages",
            "total_size",
        )
    )


def _get_latest_pages(decoded_responses: DataFrame) -> DataFrame:
    return get_latest_rows(
        decoded_responses, ["query_id", "request_url"], ["response_id"]
    )


def _select_page_links(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    return pages.selectExpr(
        "query_id AS chain",
        "request_url AS node",
        "IF(done, NULL, next_url) AS next",
        "done",
        *passthrough_columns,
    )


def decode_pages(bodies: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``body`` with its parsed columns, keeping only rows where it is a JSON object with a ``records`` array."""
    record_ddl = (
        f"struct<{', '.join(f'{quote_identifier(field)}: string' for field in fields)}>"
    )
    page_schema = StructType.fromDDL(
        f"done boolean, next_url string, total_size bigint, records array<{record_ddl}>"
    )
    arrow_type = to_arrow_type(page_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_SIZE):
                chunk = batch.slice(start, DECODE_BATCH_SIZE)
                pages = pa.array(
                    [_parse_page(body, fields) for body in chunk["body"].to_pylist()],
                    arrow_type,
                )
                passthrough = chunk.drop_columns("body")
                columns = [*passthrough.columns, *pages.flatten()]
                names = [*passthrough.column_names, *page_schema.names]
                yield pa.record_batch(columns, names).filter(pages.is_valid())

    register_pickle_by_value()
    return bodies.mapInArrow(
        decode_batches, StructType([*bodies.drop("body").schema, *page_schema])
    )


def _decode_responses(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    ok_responses = responses.where("http_status = 200").select(
        "response_id", "query_id", "request_url", "body"
    )
    return decode_pages(ok_responses, fields)


def _parse_page(body: str | None, fields: Sequence[str]) -> tuple | None:
    page = parse_object(body) or {}
    if not isinstance(page.get("records"), list):
        return None
    records, raw_records = [], None
    for index, record in enumerate(page["records"]):
        values = (
            list(map(record.get, fields))
            if isinstance(record, dict)
            else [None] * len(fields)
        )
        if not _NESTED_TYPES.isdisjoint(map(type, values)):
            raw_records = raw_records or list(
                iter_raw_elements(extract_raw_fields(body)["records"])
            )
            raw_fields = extract_raw_fields(raw_records[index])
            values = [
                raw_fields[field] if type(value) in _NESTED_TYPES else value
                for field, value in zip(fields, values)
            ]
        records.append(tuple(map(as_text, values)))
    next_url = (
        as_text(page["nextRecordsUrl"])
        if isinstance(page.get("nextRecordsUrl"), str)
        else None
    )
    total_size = as_integer(page.get("totalSize"))
    return (
        page.get("done") is True,
        next_url,
        total_size if abs(total_size or 0) < 2**63 else None,
        records,
    )
