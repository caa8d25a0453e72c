"""Waivers for reviewed and accepted data test failures, with a failure limit and an expiry date.

Some receipts are always misread, so a zero-tolerance quality gate would be overridden manually
every month and become ineffective. A waiver covers only a known issue: the release is blocked again
if failures exceed the limit, another test fails, or the waiver expires.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import is_non_empty, strip
from tillroll.operators.ranking import first_per_group
from tillroll.quality.warehouse_tests import qualified_test_name

WAIVER_SCHEMA = "test string, max_failures long, valid_until date, reason string"


def read_waivers(spark: SparkSession, path: str) -> DataFrame:
    """Read waiver CSV files using `WAIVER_SCHEMA`; a mismatched header or bad row is an error."""
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.csv(
        path, WAIVER_SCHEMA, header=True, escape='"', multiLine=True, **strict_options
    )


def get_waived_failures(
    results: DataFrame, waivers: DataFrame, as_of: date
) -> DataFrame:
    """Return each failed `test` that is waived on `as_of`, with its `failures` and the `reason`.

    Waivers without a limit, expiry date or reason are ignored. If several waivers cover a test,
    the one that expires last is used.
    """
    failed = results.filter(~F.col("passed")).select(
        qualified_test_name().alias("test"), "failures"
    )
    active_waivers = waivers.filter(
        (F.col("valid_until") >= as_of) & is_non_empty(strip("reason"))
    )
    waived = failed.join(active_waivers, "test").filter(
        F.col("failures") <= F.col("max_failures")
    )
    latest_expiring = first_per_group(
        waived, ["test"], [F.desc("valid_until"), "reason"]
    )
    return latest_expiring.select("test", "failures", "reason")
