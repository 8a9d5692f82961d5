"""Build and validate the rates, loan fact and portfolio mart tables, then publish them atomically."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lendmart.functions.sql import aliased_exprs
from lendmart.jobs import layers
from lendmart.operators import marts
from lendmart.operators.frames import union_with_label
from lendmart.operators.quality import QualityError
from lendmart.sources.warehouse import Warehouse

PUBLISHED = "published"
BUILD_FAILED = "build_failed"
CHECK_FAILED = "check_failed"
RELEASE = "rpt_lending_release"

# Maps each table in a release to the column summed for its control total.
CONTROL_COLUMNS = {
    layers.STAGED_RATES: "aud_to_usd",
    layers.LOAN_FACT: "loan_amount_aud",
    layers.PORTFOLIO_MART: "total_loan_amount_aud",
}

log = logging.getLogger(__name__)


class ReleaseAttempt(NamedTuple):
    outcome: str
    cause: str | None = None


def try_release(
    warehouse: Warehouse, release_id: int, loans: DataFrame, daily_rates: DataFrame
) -> ReleaseAttempt:
    """Replace all three tables atomically. On a quality or Spark error, keep the last release and return the failure."""
    try:
        with warehouse.transaction() as txn:
            fact = layers.build_loan_fact(txn, loans, daily_rates, unique_keys=True)
            layers.write_mart(
                txn, layers.PORTFOLIO_MART, marts.portfolio_from_fact(fact)
            )
            txn.publish(
                RELEASE, txn.spark.sql("SELECT int(?) AS release", [release_id])
            )
    except (QualityError, PySparkException) as error:
        attempt = ReleaseAttempt(
            CHECK_FAILED if isinstance(error, QualityError) else BUILD_FAILED,
            str(error).splitlines()[0],
        )
        log.warning("Release %s was not published (%s): %s", release_id, *attempt)
        return attempt
    return ReleaseAttempt(PUBLISHED)


def get_release_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's ``release``, row count and control total via the catalog, or nulls before the first release."""
    spark = warehouse.spark
    release_id = (
        warehouse.read(RELEASE).first().release if warehouse.has(RELEASE) else None
    )

    def compute_totals(table: str, column: str) -> DataFrame:
        if not warehouse.has(table):
            return spark.sql(
                "SELECT bigint(NULL) AS row_count, CAST(NULL AS decimal(38,12)) AS control_total"
            )
        measures = aliased_exprs(
            row_count="count(*)", control_total=f"CAST(sum({column}) AS decimal(38,12))"
        )
        return spark.table(warehouse.register(table)).agg(*measures)

    totals = union_with_label(
        {
            table: compute_totals(table, column)
            for table, column in CONTROL_COLUMNS.items()
        },
        "table_name",
    )
    # Materialize the three rows now, because the catalog names will resolve to later releases once they are published.
    return spark.createDataFrame(
        totals.withColumn("release", lit(release_id).cast("int")).toArrow()
    )
