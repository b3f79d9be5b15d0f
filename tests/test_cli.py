import json
import re
from dataclasses import asdict
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from tests.scripted_crm import contact_service, scripted_service
from tests.support import CONTACTS, at, column
from tideline import read_catalog_folder
from tideline.cli import main
from tideline.config import Config
from tideline.errors import ConfigurationError
from tideline.functions.columns import local_frame

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def config(spark, tmp_path, monkeypatch) -> str:
    """Return the path to a config using the example catalog and a Parquet source with only the payments table."""
    payments_spec = read_catalog_folder(EXAMPLES_DIR / "catalog")[1]
    df = local_frame(
        spark, [(1, Decimal("9.90"), "EUR", None, at(1))], payments_spec.source_schema
    )
    df.write.parquet(str(tmp_path / "lake/shop/payments"))
    monkeypatch.setenv("BASE", str(tmp_path))
    path = tmp_path / "config.yaml"
    path.write_text(
        f"catalog: {EXAMPLES_DIR / 'catalog'}\n"
        "sources: {shop: {format: parquet, root: '${BASE}/lake'}}\n"
        "warehouse: {format: parquet, root: '${BASE}/warehouse'}\n"
    )
    return str(path)


def test_reads_example_config(spark, monkeypatch):
    example = Config.read(EXAMPLES_DIR / "replication.yaml")
    assert [str(spec.id) for spec in example.catalog] == [
        "crm.contact",
        "shop.payments",
        "shop.subscribers",
    ]
    assert [column_spec.required for column_spec in example.catalog[2].columns] == [
        True,
        True,
        False,
        True,
    ]
    monkeypatch.delenv("SHOP_USER", raising=False)
    with pytest.raises(ConfigurationError, match="SHOP_USER"):
        example.open_source(spark, "shop", at(0))


def test_plan_export_replicate_compact_and_undo_commands(
    config, warehouse, tmp_path, capsys
):
    def run_command(name, *options):
        assert (
            main(
                [
                    name,
                    config,
                    "shop.payments",
                    "--run-at",
                    "2026-01-01T03:00+01:00",
                    *options,
                ]
            )
            == 0
        )
        return capsys.readouterr().out

    assert "INCREMENTAL" in run_command("plan")
    run_command("export", "--to", str(tmp_path / "out"))
    assert list(tmp_path.glob("out/2026/01/01/payments/shop-020000/*.csv"))
    assert "COMMITTED" in run_command("replicate")
    run_command("compact")
    assert column(warehouse.table("shop", "payments").read(), "payment_id") == [1]
    assert "1970-01-01" in run_command("undo", "--since", "2026-01-01")


def test_sources_are_described_counted_exported_and_imported(
    config, warehouse, tmp_path, capsys
):
    def run_command(name, *options):
        assert main([name, config, "shop.payments", *options]) == 0
        return capsys.readouterr().out

    assert re.search(r"amount *\|2 *\|NUMERIC\(12,2\)", run_command("describe"))
    assert re.search(r"payments *\|1 ", run_command("counts"))
    assert re.search(
        r"payment_id:BIGINT:yes;.*\|1 *\|1 *\|2025-03-09 02:01:00",
        run_command("inspect"),
    )
    run_command("export", "--to", str(tmp_path / "out"))
    assert [
        "COMMITTED" in run_command("import", "--from", str(tmp_path / "out"))
        for _ in range(2)
    ] == [True, False]
    [imported_part] = warehouse.table("shop", "payments").parts
    assert column(warehouse.table("shop", "payments").read(), "amount") == [
        Decimal("9.90")
    ]
    run_command("reload")
    assert imported_part.folder not in run_command("expired", "--retention-days", "7")
    assert imported_part.folder in run_command("expired", "--retention-days", "0")


def test_commands_handle_crm_identifier_case_consistently(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    def run_command(name, *options, transport=contact_service):
        monkeypatch.setattr(
            "tideline.config.CrmService",
            lambda *credentials: scripted_service(transport),
        )
        return main(
            [
                name,
                str(tmp_path / "config.yaml"),
                "crm",
                "--run-at",
                "2026-01-01",
                *options,
            ]
        )

    def read_contacts():
        return warehouse.table("crm", "contact").read()

    table_config = {
        "marking_column": CONTACTS.marking_column,
        "primary_keys": CONTACTS.primary_keys,
    }
    (tmp_path / "crm").mkdir()
    (tmp_path / "crm/contact.yaml").write_text(
        json.dumps({**table_config, "columns": list(map(asdict, CONTACTS.columns))})
    )
    # The URL and credentials are dummy values.
    source = {
        "format": "crm",
        "base_url": "https://crm.invalid",
        "client_id": "id",
        "client_secret": "hush",
    }
    settings = {
        "catalog": ".",
        "sources": {"crm": source},
        "warehouse": {"format": "parquet", "root": warehouse.root},
    }
    (tmp_path / "config.yaml").write_text(json.dumps(settings))

    quarantine_args = "--quarantine", str(tmp_path / "quarantine")
    assert (
        run_command(
            "ingest", *quarantine_args, transport=partial(contact_service, sent=10)
        )
        == 1
    )
    assert not warehouse.table("crm", "contact").exists
    for args in [
        ("ingest", *quarantine_args),
        ("replicate",),
        ("compact",),
        ("reload",),
        ("counts",),
    ]:
        assert run_command(*args) == 0 and read_contacts().count() == 40
    assert (
        run_command("undo", "--since", "2026-01-01") == 0 and read_contacts().isEmpty()
    )
    assert run_command("export", "--to", str(tmp_path / "out")) == 0
    [exported_csv] = tmp_path.glob("out/2026/01/01/contact/*/contact_0.csv")
    assert exported_csv.read_text().startswith(
        "Id,Score,LastModifiedDate,IsDeleted\nc00,"
    )
    assert (
        run_command("import", "--from", str(tmp_path / "out")) == 0
        and read_contacts().count() == 40
    )
    assert read_contacts().columns[:3] == ["id", "score", "lastmodifieddate"]


def test_errors_print_message_and_return_nonzero_exit_code(config, capsys):
    assert main(["replicate", config, "shop"]) == 1
    assert "the source has no table shop.subscribers" in capsys.readouterr().err
    assert main(["plan", config, "shop.typo"]) == 1
    assert main(["plan", f"{config}.missing"]) == 1


def test_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "replicate_catalog: " in capsys.readouterr().out
    assert (
        main(
            [
                "job",
                "table_row_counts",
                str(data_root / "sf0.001"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
