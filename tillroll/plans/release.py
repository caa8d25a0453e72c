"""Release a build's client files atomically, provided that its data tests passed.

Under `<target>/releases`, the highest-numbered manifest in `released` points to the folder that may
be delivered to clients. Manifests in `held` point to blocked releases, for debugging the failure.
If there is an intact release to compare with, both kinds include a `restatements` table that
summarizes the changes per client, and `patches` containing the changed cells.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillroll.delivery import jobs as delivery_jobs
from tillroll.delivery import restatements
from tillroll.delivery.extracts import write_client_extracts
from tillroll.quality import warehouse_tests
from tillroll.quality.waivers import get_waived_failures
from tillroll.storage.csv_files import read_csv
from tillroll.storage.editions import Edition, Editions, compute_fingerprints
from tillroll.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RELEASED, HELD = "released", "held"
RESTATEMENTS_FOLDER = "restatements"
DELIVERIES = (
    delivery_jobs.export_category_performance,
    delivery_jobs.export_panel_summary,
    delivery_jobs.deliver_client_reports,
)


@dataclass(frozen=True)
class Outcome:
    """An edition's status (`RELEASED` or `HELD`), failed tests and row count per delivery job."""

    status: str
    edition: Edition
    failed_tests: list[str]
    row_counts: dict[str, int]


def releases(warehouse: Warehouse, status: str = RELEASED) -> Editions:
    """Return the edition store for released or held client files, depending on `status`."""
    return Editions(warehouse.spark, warehouse.path("releases"), series=status)


def get_patch_folder(outputs: Warehouse, base_release: Edition) -> str:
    """Return an edition's patch folder, named after the only release the patches apply to."""
    return outputs.path(f"{delivery_jobs.PATCHES}/since-release-{base_release.number}")


def _add_restatements(
    outputs: Warehouse, extracts: DataFrame, previous: Edition
) -> None:
    if not previous.damage().isEmpty():
        logger.warning(
            "no restatements: the release in %s is damaged", previous.outputs.folder
        )
        return
    delivered = read_csv(
        outputs.spark, previous.outputs.path(delivery_jobs.EXTRACTS), extracts.schema
    )
    change_summary, patches = restatements.diff_deliveries(delivered, extracts)
    outputs.replace(RESTATEMENTS_FOLDER, change_summary)
    write_client_extracts(patches, extracts, get_patch_folder(outputs, previous))


def _get_waiver_reasons(
    warehouse: Warehouse, waivers: DataFrame, as_of: date
) -> dict[str, str]:
    waived = get_waived_failures(
        warehouse.read(warehouse_tests.RESULTS_TABLE), waivers, as_of
    )
    return {row.test: row.reason for row in waived.collect()}


def prepare_and_release(
    source: str, warehouse: Warehouse, as_of: date, waivers: DataFrame | None = None
) -> Outcome:
    """Write all client files from a completed build's marts and release them if its tests passed.

    A failed test blocks the release unless one of the `waivers` covers it, in which case the
    manifest records the waiver's reason.
    """
    failed_tests = warehouse_tests.failed_tests(warehouse)
    waiver_reasons = (
        {} if waivers is None else _get_waiver_reasons(warehouse, waivers, as_of)
    )
    status = HELD if set(failed_tests) - waiver_reasons.keys() else RELEASED
    editions = releases(warehouse, status)
    draft = editions.draft()
    job_outputs = {
        job.__name__: job(
            warehouse.spark, source, draft.outputs.folder, warehouse.folder
        )
        for job in DELIVERIES
    }
    if previous := releases(warehouse).current():
        _add_restatements(
            draft.outputs, job_outputs["export_category_performance"], previous
        )
    fingerprints = compute_fingerprints(job_outputs)
    metadata = {
        "as_of": as_of.isoformat(),
        "failed_tests": failed_tests,
        "outputs": fingerprints,
    }
    if waiver_reasons:
        metadata["waived_tests"] = waiver_reasons
    edition = editions.publish(draft, metadata)
    logger.info("the client files in %s are %s", edition.outputs.folder, status)
    return Outcome(
        status,
        edition,
        failed_tests,
        {name: fingerprints[name]["rows"] for name in job_outputs},
    )
