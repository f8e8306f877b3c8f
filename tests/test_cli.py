"""End-to-end tests of the CLI commands."""

from __future__ import annotations

from sievehouse.cli import main
from sievehouse.crm import campaigns
from sievehouse.plans.checking import read_result_history
from sievehouse.plans.cleaning import CleanLayer
from sievehouse.plans.dimension import Dimension
from sievehouse.plans.staging import Staging
from sievehouse.sources.folder import TableFolder
from tests.support import (
    data_dir,
    export,
    make_raw_df,
    make_record_id,
    rows_of,
    version,
)


def test_load_extract_refresh_rescan_and_monitor(spark, warehouse, tmp_path, capsys):
    export_dir = tmp_path / "exports"
    (export_dir / "grant_award").mkdir(parents=True)
    header = "id,isdeleted,systemmodstamp,awarded_on__c"
    (export_dir / "grant_award/a.csv").write_text(
        f"{header}\n{make_record_id(1)},false,2026-01-01,never\n"
    )
    source_path = str(tmp_path / "source")
    make_raw_df(
        spark, [version(1, 1), version(" ", 2)], ("awarded_on__c",)
    ).write.parquet(source_path)
    warehouse_args = ["--warehouse", warehouse.root]
    catalog_args = [*warehouse_args, "--catalog", data_dir("sf0.001")]

    assert main(["load-csv", str(export_dir), *warehouse_args]) == 0
    assert main(["refresh", *catalog_args]) == 0
    assert main(["smoke", *catalog_args]) == 0
    assert main(["extract", "grant_award", source_path, *warehouse_args]) == 0
    assert main(["refresh", "--object", "grant_award", *catalog_args]) == 0
    assert main(["smoke", *catalog_args]) == 1
    assert main(["reset-rule", "--rule", "69", *catalog_args]) == 0
    assert main(["check", "--rule", "69", *catalog_args]) == 0
    assert main(["compact", "--relandings", *warehouse_args]) == 0
    assert main(["audit", *warehouse_args]) == 0

    def run_and_read(command: list[str], table: str, exit_code: int):
        output_dir = str(tmp_path / str(len(list(tmp_path.iterdir()))))
        assert main([*command, *warehouse_args, "--out", output_dir]) == exit_code
        return spark.read.parquet(f"{output_dir}/{table}")

    assert main(["history", "grant_award", *warehouse_args]) == 0
    assert rows_of(
        run_and_read(["history", "grant_award", "--as-of", "2026-01-01"], "records", 0),
        "record_id",
    ) == [make_record_id(1)]
    assert rows_of(
        run_and_read(["landings"], "files", 0), "file_name", "file_lines"
    ) == [("a.csv", 2)]
    assert run_and_read(["profile"], "field_profile", 0).count() == 4
    assert rows_of(
        run_and_read(["monitor"], "critical", 1), "object_name", "open_exceptions"
    ) == [("grant_award", 1)]
    assert rows_of(
        run_and_read(["health"], "summary", 1), "critical_open", "worst_record"
    ) == [(1, " ")]
    assert rows_of(
        run_and_read(["health", "--as-of", "2020-01-01"], "summary", 0),
        "open_exceptions",
    ) == [0]
    assert "1 rows landed" in capsys.readouterr().out
    date_rule_results_df = read_result_history(warehouse).filter("rule_id = 69")
    assert rows_of(date_rule_results_df, "run_id", "rows_checked", "failed_count") == [
        (2, 1, 1),
        (4, 1, 0),
        (5, 2, 1),
    ]


def test_fix_correct_and_publish(spark, warehouse):
    tables_dir = data_dir("sf0.001")
    warehouse_args = ["--warehouse", warehouse.root]
    table_args = [*warehouse_args, "--tables", tables_dir]

    Staging(warehouse, "contact").rebuild(
        TableFolder(spark, tables_dir).raw("contact"), warehouse.new_run()
    )
    assert main(["check", "--drain", "--batch-rows", "80", *table_args]) == 0
    assert main(["fix", "contact", *table_args]) == 0
    assert not warehouse.table("fixed/contact").exists
    assert main(["fix", "contact", "--apply", *table_args]) == 0
    assert (
        warehouse.table("fixed/contact")
        .read()
        .filter("mailingcity LIKE '%,%'")
        .isEmpty()
    )

    assert main(["refresh", "--object", "campaign", *table_args]) == 0
    assert (
        main(["correct", f"{tables_dir}/campaign_correction.parquet", *warehouse_args])
        == 0
    )
    assert main(["dimension", *warehouse_args]) == 0
    layer = CleanLayer(warehouse, campaigns.CLEAN)
    dimension = Dimension(warehouse, "campaign")
    assert not layer.correction_log().isEmpty()
    names = rows_of(layer.read(), "record_id", "name")
    assert rows_of(dimension.read(), "record_id", "campaign_name") == names


def test_report(spark, tmp_path):
    output_dir = str(tmp_path / "report")
    assert (
        main(
            [
                "report",
                "discrepancy_summary",
                "--tables",
                data_dir("sf0.001"),
                "--out",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 1
    as_of_args = [
        "--tables",
        data_dir("sf0.001"),
        "--as-of",
        "2100-01-01",
        "--out",
        f"{output_dir}2",
    ]
    assert main(["report", "expired_card_watchlist", *as_of_args]) == 0
    assert min(rows_of(spark.read.parquet(f"{output_dir}2"), "days_past")) > 50 * 365


def test_stream(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    make_raw_df(spark, [version(1, 1), version(1, 2), version(2, 1)]).write.parquet(
        input_dir
    )
    assert (
        main(["stream", "grant_award", input_dir, "--warehouse", warehouse.root]) == 0
    )
    assert rows_of(Staging(warehouse, "grant_award").read(), "id") == [
        make_record_id(1),
        make_record_id(2),
    ]
    main(["check", "--warehouse", warehouse.root, "--catalog", data_dir("sf0.001")])
    assert 2 in rows_of(read_result_history(warehouse), "rows_checked")


def test_stream_from_raw_table(warehouse, tmp_path):
    export_dir = export(tmp_path, "payment/a.csv", "id\nshort\n")
    warehouse_args = ["--warehouse", warehouse.root]
    assert [
        main(["stream", "payment", *warehouse_args]),
        main(["stream-csv", "payment", export_dir, *warehouse_args]),
    ] == [0, 0]
    assert main(["stream", "payment", *warehouse_args]) == 0
    assert rows_of(
        read_result_history(warehouse).filter("failed_count > 0"), "check_name"
    ) == ["PAY-002"]
