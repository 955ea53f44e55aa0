"""Write the three reports for a dataset in a run: summary CSV, combined CSV and HTML."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tieout.functions.headers import named
from tieout.functions.status import (
    COUNT_COLUMN_BY_STATUS,
    STATUS_COLUMN,
    STATUSES,
    status_sort_key,
)
from tieout.operators.compare import (
    ACTUAL_SUFFIX,
    HASH_ACTUAL,
    HASH_EXPECTED,
    Sides,
    classify,
    with_hashes,
)
from tieout.operators.counting import count_by_key
from tieout.operators.differences import find_discrepancies
from tieout.operators.salting import deterministic_salt
from tieout.operators.scoring import sum_counts
from tieout.session import concurrently
from tieout.sinks.html_pages import HtmlReport, Paging, repartition_by_page, write_pages
from tieout.sources.csv_files import DIALECT, read_written_csv
from tieout.storage import files
from tieout.storage.scratch import checkpoint


def materialize_reconciled_rows(
    sides: Sides, *, faults_only: bool = False
) -> DataFrame:
    """Sort the reconciled rows by key (as strings) and status, and checkpoint them for reuse across reports."""
    reconciled_df = find_discrepancies(sides) if faults_only else classify(sides)
    # Salt the sort key; otherwise all rows of a hot key would end up in one partition.
    reconciled_df = reconciled_df.withColumn(
        "_tie_breaker", deterministic_salt(reconciled_df)
    )
    # The sort scans its input twice, first to sample range bounds. Both scans reuse the join's shuffle, so skip caching.
    sorted_df = reconciled_df.orderBy(
        *map(named, sides.keys), status_sort_key(), "_tie_breaker"
    )
    return with_hashes(checkpoint(sorted_df.drop("_tie_breaker")), sides)


def build_report_detail(reconciled_df: DataFrame, sides: Sides) -> DataFrame:
    """Select the report columns: audit trail, keys, destination values, both hashes and status."""
    id_columns = [
        *sides.riders(sides.expected),
        *sides.riders(sides.actual),
        *sides.keys,
    ]
    value_columns = [named(name + ACTUAL_SUFFIX).alias(name) for name in sides.values]
    return reconciled_df.select(
        *map(named, id_columns),
        *value_columns,
        HASH_EXPECTED,
        HASH_ACTUAL,
        STATUS_COLUMN,
    )


def count_by_status(sides: Sides) -> dict[str, int]:
    """Count reconciled rows by status without materializing them."""
    totals = sum_counts(count_by_key(sides)).first()
    return {
        status: totals[count_column]
        for status, count_column in COUNT_COLUMN_BY_STATUS.items()
    }


@dataclass(frozen=True)
class Reports:
    """Paths and writers for a dataset's reports. ``label`` is the HTML title and defaults to the folder name.

    Reports are only overwritten when a resumed run sets ``redo`` to replace its own partial output.
    """

    spark: SparkSession
    folder: str
    stamp: str
    label: str | None = None
    redo: bool = False

    @property
    def summary_path(self) -> str:
        return f"{self.folder}/summary_{self.stamp}.csv"

    @property
    def combined_path(self) -> str:
        return f"{self.folder}/combined_{self.stamp}"

    @property
    def html_path(self) -> str:
        return f"{self.folder}/report_{self.stamp}"

    def any_exists(self) -> bool:
        """Return whether any of the three reports exists, even if only partially written."""
        return any(
            files.exists(self.spark, path)
            for path in (self.summary_path, self.combined_path, self.html_path)
        )

    def write(
        self, sides: Sides, *, faults_only: bool = False
    ) -> tuple[DataFrame, dict[str, int]]:
        """Reconcile and write all three reports. Returns the reported rows and the audit's row counts by status.

        With ``faults_only``, matches are counted but not listed, which avoids sorting and writing most rows.
        """
        reconciled_df = materialize_reconciled_rows(sides, faults_only=faults_only)
        detail = build_report_detail(reconciled_df, sides)
        _, html_report = concurrently(
            self.spark,
            lambda: self.write_combined(detail),
            lambda: self.write_html(
                detail, sides.keys, count_by_status(sides) if faults_only else None
            ),
        )
        self.write_summary(html_report.counts)
        return reconciled_df, html_report.counts

    def write_summary(self, counts: Mapping[str, int]) -> None:
        """Write one CSV line per status with a non-zero count, in reporting order."""
        lines = [
            f"{STATUS_COLUMN},count",
            *(
                f"{status},{counts[status]}"
                for status in STATUSES
                if counts.get(status)
            ),
        ]
        files.write_text(
            self.spark, self.summary_path, "\n".join(lines) + "\n", replace=self.redo
        )

    def write_combined(self, detail: DataFrame) -> None:
        """Write ``detail`` as CSV part files whose names sort in row order."""
        detail.write.options(**DIALECT).csv(self.combined_path, mode=self._mode)

    def write_html(
        self,
        detail: DataFrame,
        keys: Sequence[str],
        counts: dict[str, int] | None = None,
        page_rows: int | None = None,
    ) -> HtmlReport:
        """Write the colour-coded pages and their index. The legend shows ``counts``, or those of ``detail`` if omitted.

        Pages are limited by rows and bytes. If ``page_rows`` is set, all but the last have exactly that many rows instead.
        """
        label = self.label or self.folder.rstrip("/").rpartition("/")[2]
        paging = Paging()
        if page_rows:
            detail = repartition_by_page(detail, page_rows)
            paging = Paging(page_rows, text_bytes=None)
        return write_pages(
            detail,
            keys,
            self.html_path,
            label,
            self.stamp,
            counts=counts,
            paging=paging,
            mode=self._mode,
        )

    def read_summary(self) -> DataFrame:
        """Read the summary CSV and add a 1-based ``line_no`` that excludes the header."""
        summary = read_written_csv(
            self.spark, self.summary_path, f"{STATUS_COLUMN} string, count long"
        )
        return summary.withColumn(
            "line_no", (monotonically_increasing_id() + 1).cast("int")
        )

    @property
    def _mode(self) -> str:
        return "overwrite" if self.redo else "errorifexists"
