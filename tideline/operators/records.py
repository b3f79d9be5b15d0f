"""Cast and validate raw CRM records, and deduplicate them to each object's current version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, isnull, to_json, when

from tideline.catalog import TableSpec
from tideline.functions.columns import quote_identifiers, evaluate_once, struct_of
from tideline.functions.times import parse_instant
from tideline.operators.constraints import INVALID_COLUMNS, conform_to_schema
from tideline.operators.versions import get_latest_rows

# System fields present on every CRM object.
ID = "Id"
MODIFIED = "LastModifiedDate"
CREATED = "CreatedDate"

# The order in which records were delivered.
DELIVERY_ORDER = ["response_id", "record_position"]


def cast_records(
    records: DataFrame, spec: TableSpec, **timestamp_fields: str
) -> DataFrame:
    """Cast the declared fields to their types, lowercase their names and add ``unfit_columns``.

    Each ``timestamp_fields`` entry adds a UTC timestamp column parsed from the named field. Parsing
    uses the raw string, which may exceed the declared length and still be a valid timestamp.
    """
    parsed_df = evaluate_once(
        records,
        {name: parse_instant(field) for name, field in timestamp_fields.items()},
    )
    return conform_to_schema(parsed_df, spec).withColumnsRenamed(
        {name: name.lower() for name in spec.column_names}
    )


def get_valid_records(
    records: DataFrame, spec: TableSpec, **timestamp_fields: str
) -> DataFrame:
    """Return the typed records that conform to the schema and whose ``timestamp_fields`` all parse."""
    return (
        cast_records(records, spec, **timestamp_fields)
        .filter(_is_valid(timestamp_fields))
        .drop(INVALID_COLUMNS)
    )


def validate_records(
    records: DataFrame, spec: TableSpec, **timestamp_fields: str
) -> DataFrame:
    """Return all typed records, tagging invalid ones with a ``reason`` and their raw values as JSON in ``record``."""
    typed_df = cast_records(
        records.withColumn("_text", struct_of(spec.column_names)),
        spec,
        **timestamp_fields,
    )
    reasons = [expr(f"'unfit: ' || nullif({INVALID_COLUMNS}, '')")]
    reasons += [
        when(isnull(name), f"no instant: {field}")
        for name, field in timestamp_fields.items()
    ]
    is_rejected = ~_is_valid(timestamp_fields)
    rejection_cols = {
        "reason": when(is_rejected, concat_ws("; ", *reasons)),
        "record": when(is_rejected, to_json("_text")),
    }
    return typed_df.withColumns(rejection_cols).drop("_text", INVALID_COLUMNS)


def select_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason", "record")


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return quarantine rows with each invalid record's delivery position, rejection reason and raw values."""
    return validated_df.filter("reason IS NOT NULL").select(
        *DELIVERY_ORDER, "reason", "record"
    )


def current_versions(usable: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest record per ``id`` by ``modified_at``, then delivery order, including soft-deleted ones."""
    return get_latest_rows(
        usable, [ID.lower()], ["modified_at", *DELIVERY_ORDER], **aggregates
    )


def get_current_objects(
    records: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    timestamp_fields: Mapping[str, str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return typed ``columns`` of each object's current version, validating all fields but pruning before the shuffle."""
    timestamp_fields = {"modified_at": MODIFIED, **(timestamp_fields or {})}
    selected_cols = dict.fromkeys(
        [ID.lower(), *columns, *timestamp_fields, *DELIVERY_ORDER]
    )
    valid_df = get_valid_records(records, spec, **timestamp_fields).select(
        *quote_identifiers(selected_cols)
    )
    return current_versions(valid_df, **aggregates).drop(*DELIVERY_ORDER)


def get_active_objects(
    records: DataFrame, spec: TableSpec, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`get_current_objects`, but exclude objects whose current version is soft-deleted."""
    return get_current_objects(
        records, spec, [*columns, "isdeleted"], **aggregates
    ).filter("isdeleted IS NOT TRUE")


def _is_valid(timestamp_fields: dict[str, str]) -> Column:
    return expr(
        " AND ".join(
            [
                f"{INVALID_COLUMNS} = ''",
                *(f"isnotnull({name})" for name in timestamp_fields),
            ]
        )
    )
