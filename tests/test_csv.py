import csv
import io
import random
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    CONTACTS,
    ITEMS,
    MICROSECOND,
    at,
    row_multiset,
    column,
    items,
    run_timestamp,
)
from tideline import CsvSource, load_table
from tideline.errors import CatalogMismatchError
from tideline.functions.columns import local_frame
from tideline.loads.imports import import_new_files
from tideline.loads.records import import_files
from tideline.sinks.csv_files import ExportFolder
from tideline.sources.csv_files import parse_csv_records

# Synthetic values that exercise edge cases in CSV readers and writers.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    "NULL",
    "\\N",
    '"',
    '""',
    '"a"',
    "a,b",
    "\\",
    '\\"',
    "\n",
    "\r\n",
    "\r",
    "#a",
    "é😀",
    "\t",
]


def generate_edge_case_strings(count: int) -> list[str]:
    rng = random.Random(count)
    return EDGE_CASE_STRINGS + [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=3)) for _ in range(count)
    ]


@pytest.fixture
def exports(spark, tmp_path) -> ExportFolder:
    return ExportFolder(
        spark, str(tmp_path / "export root"), date(2025, 5, 1), "Open Items"
    )


def test_parses_bodies_written_by_csv_module(spark):
    rng = random.Random(1)
    values = generate_edge_case_strings(100)
    files = []
    expected = []
    for file_number in range(60):
        header = rng.sample(["a", "b", "c,d", "A", "other"], rng.randint(1, 5))
        records = [
            dict(zip(header, rng.choices(values, k=5))) for _ in range(rng.randrange(6))
        ]
        buffer = io.StringIO()
        writer_options = {
            "lineterminator": rng.choice(["\n", "\r\n"]),
            "quoting": rng.choice([0, csv.QUOTE_ALL]),
        }
        writer = csv.DictWriter(buffer, header, **writer_options)
        writer.writeheader()
        writer.writerows(records)
        files.append((file_number, buffer.getvalue()))
        for position, record in enumerate(records, start=1):
            expected.append(
                (
                    file_number,
                    position,
                    *[record.get(name) or None for name in ("a", "b", "c,d")],
                )
            )
    assert row_multiset(
        parse_csv_records(
            local_frame(spark, files, "n int, body string"), ["a", "b", "c,d"]
        )
    ) == row_multiset(expected)


def test_parses_blank_lines_ragged_rows_and_large_fields(spark):
    large_value = 'a "quoted" line\n' * 20_000
    body = (
        '\na,b\n\n1\r\n\r\n2,3,surplus\n,\n5" disk,"'
        + large_value.replace('"', '""')
        + '"'
    )
    records_df = parse_csv_records(
        local_frame(spark, [(body,), ("",), ("a,b",)], "body string"), ["a", "b"]
    )
    assert row_multiset(records_df) == row_multiset(
        [(1, "1", None), (2, "2", "3"), (3, None, None), (4, '5" disk', large_value)]
    )


def test_exported_values_round_trip(spark, exports):
    rows = [
        (item_id, text, at(30) + MICROSECOND)
        for item_id, text in enumerate(generate_edge_case_strings(300))
    ] + [(None,) * 3]
    assert exports.export(items(spark, *rows), "1", max_file_rows=20)
    assert not exports.export(items(spark, *rows), "1")
    assert row_multiset(exports.read_export("1", ITEMS.source_schema)) == row_multiset(
        rows
    )
    for path in Path(exports.root, "2025/05/01/Open Items/1").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ITEMS.column_names and len(records) <= 20


def test_downloads_land_in_job_directory_idempotently(spark, exports):
    job_ids = ["plain", "a b+c%41é", "../up", "_hidden"]
    rows = [
        (job_id, file_number, f"a\n{file_number}é\n")
        for job_id in job_ids
        for file_number in (0, 1)
    ]
    files_df = local_frame(spark, rows, "job_id string, file_number int, body string")
    assert exports.landed().isEmpty()
    assert [exports.land(files_df), exports.land(files_df)] == [8, 0]
    assert row_multiset(exports.landed()) == row_multiset(
        (f"2025/05/01/Open Items/{job_id}", body) for job_id, _, body in rows
    )
    assert (
        Path(exports.path, "plain/open_items_1.csv").read_text(encoding="utf-8")
        == "a\n1é\n"
    )


def test_file_import_is_atomic_and_idempotent(spark, warehouse):
    header = "LastModifiedDate,Id\n"
    bodies = {
        "good": "t,a\nt,b",
        "same key elsewhere": "t,a",
        "unfit": "t,c\nt,too long",
        "twice": "t,d\nt,d",
        "no": "",
    }
    files_df = local_frame(
        spark,
        [(name, header + body) for name, body in bodies.items()],
        "name string, body string",
    )
    for run_number in (1, 2):
        report_df = import_files(
            warehouse.table("crm", "contact"),
            files_df,
            ["name"],
            CONTACTS,
            run_timestamp(run_number),
        )
    assert column(report_df.filter("status = 'FAILED'"), "name") == ["twice", "unfit"]
    assert column(report_df, "records_received") == [0, 1, 2, 2, 2]
    stored_df = (
        warehouse.table("crm", "contact")
        .read()
        .select("name", "id", "dw_run_timestamp")
    )
    assert row_multiset(stored_df) == row_multiset(
        [
            ("good", "a", run_timestamp(1)),
            ("good", "b", run_timestamp(1)),
            ("same key elsewhere", "a", run_timestamp(1)),
        ]
    )


def test_load_table_reads_from_csv_source(spark, warehouse, tmp_path):
    source_dir = tmp_path / "drop/shop/items"
    source_dir.mkdir(parents=True)
    (source_dir / "1.csv").write_bytes(
        b'changed_at,extra,label,id\r\n2025-03-09 02:30:00,x,"a,b", 7\r\n'
    )
    (source_dir / "2.csv").write_bytes(b"id,label,changed_at\n8,c,2025-03-09T02:31:00")
    target = warehouse.target(ITEMS)
    load_table(target, CsvSource(spark, str(tmp_path / "drop")), run_timestamp(1))
    assert row_multiset(target.read()) == row_multiset(
        [(7, "a,b", at(30), run_timestamp(1)), (8, "c", at(31), run_timestamp(1))]
    )


def test_new_files_are_imported_atomically_using_per_file_headers(
    spark, warehouse, tmp_path
):
    def write_file(relative_path, content):
        path = tmp_path / "tree [1]" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())

    def run_import(run_number):
        return import_new_files(
            warehouse.target(ITEMS),
            str(tmp_path / "tree [1]"),
            run_timestamp(run_number),
        )

    assert run_import(1).rows_written == 0
    write_file(
        "2025/03/01/items/a b%/1.csv",
        'id,label,changed_at\n1,"a\r\nb",\n2,"",2025-03-09T02:30:00.000001\n',
    )
    write_file("2025/03/02/items/[j]/1.csv", "other,changed_at,label,id\r\nx,,é,3\r\n")
    write_file("2025/03/02/others/1/1.csv", "unrelated\n1\n")
    assert [run_import(run_number).rows_written for run_number in (1, 2)] == [3, 0]
    write_file("2025/03/03/items/1/good.csv", "label,id,changed_at\nd,4,\n")
    write_file("2025/03/03/items/1/bad.csv", "label,id,changed_at\ntaken,1,\n")
    assert run_import(3).outcome == "REFUSED"
    write_file("2025/03/03/items/1/bad.csv", "label,id\ne,5\n")
    with pytest.raises(CatalogMismatchError, match="changed_at"):
        run_import(3)
    write_file("2025/03/03/items/1/bad.csv", "label,id,changed_at\n")
    run_import(4)
    expected = [
        (1, "a\r\nb", None, run_timestamp(1)),
        (2, "", at(30) + MICROSECOND, run_timestamp(1)),
        (3, "é", None, run_timestamp(1)),
    ]
    assert row_multiset(warehouse.target(ITEMS).read()) == row_multiset(
        [*expected, (4, "d", None, run_timestamp(4))]
    )
