"""Tests that client files are released atomically, regardless of where a run fails."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import read_csv_rows, run_sql_definition, collect_rows
from tests.inputs import make_category, make_line, lookup, write_inputs
from tillroll import cli
from tillroll.config import DEFAULT_AS_OF
from tillroll.delivery.jobs import EXTRACTS
from tillroll.delivery.restatements import DELIVERED_KEY
from tillroll.models.panel import STORED_MODELS, Panel
from tillroll.operators.changes import apply_patch
from tillroll.plans import jobs, release
from tillroll.quality.waivers import read_waivers
from tillroll.storage import files
from tillroll.storage.csv_files import read_csv
from tillroll.storage.editions import Edition
from tillroll.storage.warehouse import Warehouse

LINES = [make_line(), make_line(normalized_brand="Emu", date=date(2026, 2, 1))]


def write_source(path_factory, *subscriptions: str) -> str:
    return write_inputs(
        path_factory.mktemp("inputs"),
        raw_transactions=LINES,
        category_hierarchy=[make_category("Milk")],
        lookup_lines=lookup("subscriptions", *subscriptions),
    )


def read_current_edition(
    warehouse: Warehouse, status: str = release.RELEASED
) -> dict[Path, bytes]:
    """Return the contents of every file in the current edition, keyed by path."""
    folder = Path(release.releases(warehouse, status).current().outputs.folder)
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def list_delivered_clients(
    warehouse: Warehouse, status: str = release.RELEASED
) -> list[str]:
    reports = (
        path
        for path in read_current_edition(warehouse, status)
        if path.suffix == ".html"
    )
    return sorted(path.parts[-3].partition("-")[0] for path in reports)


def assert_patches_reproduce_edition(
    previous: Edition, current: Edition, warehouse: Warehouse
) -> None:
    def read_export(folder: str, *extra_columns: str) -> DataFrame:
        string_columns = [
            F.lit("").alias(name) for name in ("client_name", *extra_columns)
        ]
        schema = (
            warehouse.read("mart_category_performance")
            .select(*string_columns, "*")
            .schema
        )
        return read_csv(warehouse.spark, folder, schema)

    previous_df, current_df = (
        read_export(edition.outputs.path(EXTRACTS)) for edition in (previous, current)
    )
    patch_df = read_export(
        release.get_patch_folder(current.outputs, previous), "change"
    )
    assert collect_rows(
        apply_patch(previous_df, patch_df, DELIVERED_KEY)
    ) == collect_rows(current_df)


@pytest.fixture(scope="module")
def first_release(spark, tmp_path_factory):
    source = write_source(tmp_path_factory, "Acme,,,", "Bolt,,Corner,2026-03")
    target = tmp_path_factory.mktemp("target")
    return (
        source,
        target,
        collect_rows(jobs.monthly_product_release(spark, source, str(target))),
    )


@pytest.fixture
def released(spark, first_release, target) -> Warehouse:
    """Return a per-test warehouse containing a copy of the first release."""
    return Warehouse(spark, shutil.copytree(first_release[1], target))


def test_passing_build_releases_all_files(first_release, released):
    source, _, steps = first_release
    stored_row_count = sum(
        len(run_sql_definition(source, name)) for name in STORED_MODELS
    )
    assert steps == [
        (1, "monthly_full_build", stored_row_count, "built"),
        (2, "run_data_tests", 0, "passed"),
        (3, "export_category_performance", 3, "released"),
        (4, "export_panel_summary", 2, "released"),
        (5, "deliver_client_reports", 3, "released"),
    ]
    edition = release.releases(released).current()
    assert edition.damage().isEmpty()
    assert list_delivered_clients(released) == ["Acme", "Acme", "Bolt"]
    assert len(read_csv_rows(edition.outputs.path("panel_summary.csv"))) == 2
    assert release.releases(released, release.HELD).current() is None


def test_tampered_report_is_detected_and_rebuilt_in_new_edition(
    first_release, released
):
    editions = release.releases(released)
    tampered = editions.current()
    (report,) = Path(tampered.outputs.folder).glob("client_reports/Bolt-*/*/*.html")
    # Simulate tampering without changing the file size.
    report.write_bytes(report.read_bytes().replace(b"Bolt", b"Colt"))
    relative_path = str(report.relative_to(tampered.outputs.folder))
    assert collect_rows(tampered.damage()) == [(relative_path, "altered")]
    with pytest.raises(OSError, match="have been changed"):
        editions.reissue(tampered)

    rebuilt = release.prepare_and_release(
        first_release[0], released, DEFAULT_AS_OF
    ).edition
    assert (rebuilt.number, rebuilt.facts) == (2, tampered.facts)
    assert not rebuilt.outputs.has(release.RESTATEMENTS_FOLDER)


def test_future_date_holds_release_and_exits_nonzero(
    spark, released, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    before = read_current_edition(released)
    source = write_source(tmp_path_factory, "Core,,,2026-02")
    options = ["--source", source, "--target", released.folder, "--as-of", "2026-03-09"]
    assert cli.main(["monthly_product_release", *options]) == 1
    assert collect_rows(released.read("monthly_release_summary"))[1:] == [
        (2, "run_data_tests", 1, "failed"),
        (3, "export_category_performance", 1, "held"),
        (4, "export_panel_summary", 2, "held"),
        (5, "deliver_client_reports", 1, "held"),
    ]
    assert read_current_edition(released) == before
    held_edition = release.releases(released, release.HELD).current()
    assert held_edition.facts["failed_tests"] == [
        "fact_transactions.date_key.no_future_dates"
    ]
    assert list_delivered_clients(released, release.HELD) == ["Core"]
    assert collect_rows(held_edition.outputs.read(release.RESTATEMENTS_FOLDER)) == [
        ("Acme", "2026-02", 0, 1, 0, 0, 2.0, 0.0),
        ("Acme", "2026-03", 0, 1, 0, 0, 2.0, 0.0),
        ("Bolt", "2026-03", 0, 1, 0, 0, 2.0, 0.0),
        ("Core", "2026-02", 1, 0, 0, 0, 0.0, 2.0),
    ]

    released_edition = release.releases(released).current()
    for client, changes in ("Acme", ["withdrawn"] * 2), ("Core", ["added"]):
        (folder,) = Path(
            release.get_patch_folder(held_edition.outputs, released_edition)
        ).glob(f"client={client}-*")
        assert [row["change"] for row in read_csv_rows(folder)] == changes
    assert_patches_reproduce_edition(released_edition, held_edition, released)

    release.releases(released).reissue(held_edition)
    assert list_delivered_clients(released) == ["Core"]


def test_waiver_allows_release_and_records_reason(
    spark, first_release, released, tmp_path
):
    test_id = "fact_transactions.date_key.no_future_dates"
    waivers_path = tmp_path / "waivers.csv"
    waivers_path.write_text(
        f"test,max_failures,valid_until,reason\n{test_id},1,2026-03-09,Fast clock\n"
    )
    source, as_of = first_release[0], date(2026, 3, 9)
    steps = jobs.monthly_product_release(
        spark, source, released.folder, as_of, str(waivers_path)
    )
    assert [status for *_, status in collect_rows(steps)] == [
        "built",
        "failed",
        *["released"] * 3,
    ]
    edition = release.releases(released).current()
    assert (edition.number, edition.facts["waived_tests"]) == (
        2,
        {test_id: "Fast clock"},
    )

    expired_waivers = read_waivers(spark, str(waivers_path))
    assert (
        release.prepare_and_release(
            source, released, date(2026, 3, 10), expired_waivers
        ).status
        == "held"
    )
    assert release.releases(released).current().number == 2


def test_failure_at_any_step_keeps_previous_release_and_rerun_is_idempotent(
    released, tmp_path_factory, monkeypatch
):
    before = read_current_edition(released)
    source = write_source(tmp_path_factory, "Core,,,")

    def simulate_crash(*_):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Panel, "store", simulate_crash)
        jobs.monthly_product_release(released.spark, source, released.folder)
    assert read_current_edition(released) == before

    failure_points = [
        (release, "DELIVERIES", (*release.DELIVERIES[:step], simulate_crash))
        for step in range(3)
    ]
    for failure_point in [*failure_points, (files.Journal, "write", simulate_crash)]:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patch.setattr(*failure_point)
            release.prepare_and_release(source, released, DEFAULT_AS_OF)
        assert read_current_edition(released) == before

    restarted = release.prepare_and_release(source, released, DEFAULT_AS_OF)
    assert (restarted.edition.number, list_delivered_clients(released)) == (
        2,
        ["Core", "Core"],
    )
    after = read_current_edition(released)
    rerun = release.prepare_and_release(source, released, DEFAULT_AS_OF)
    assert (rerun.edition.number, rerun.row_counts) == (2, restarted.row_counts)
    assert read_current_edition(released) == after
