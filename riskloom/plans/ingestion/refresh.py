"""Incremental updates of stored credits and their statistics from late-arriving deliveries."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.names import literal
from riskloom.operators.aggregates import aggregate
from riskloom.plans.features.credits import aggregate_credit_statistics, read_credits
from riskloom.plans.ingestion.deliveries import accepted, parse_table_archives
from riskloom.runtime import run_concurrently, create_small_dataframe
from riskloom.sources.archives import RECORD_KEY, archive_name
from riskloom.sources.bucketed_tables import BUCKET_BYTES, BucketedTable
from riskloom.sources.layered_tables import LayeredTable
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, SCHEMAS
from riskloom.sources.storage import (
    list_complete_dirs,
    mark_complete,
    resolve_output_dir,
    save_table,
    scratch_table,
)
from riskloom.sources.tables import read_table

_LEDGER_SCHEMA = "digest string, archive_id bigint"


@dataclass(frozen=True)
class CreditStore:
    """Versioned store of credits, monthly reports, statistics and a ledger of applied archives.

    An update reads only the buckets of the affected credits and applicants, and writes only the
    changes, under the next version number. The ledger is committed last and determines the current
    version, so an interrupted update has no effect and is retried on the next run.
    """

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the current version: 0 before any delivery, -1 before the store is created."""
        return len(list_complete_dirs(self.spark, f"{self.path}/applied/layer=*")) - 1

    def create(
        self, credits: DataFrame, reports: DataFrame, bucket_bytes: int = BUCKET_BYTES
    ) -> None:
        """Write the credits, reports and their statistics as version 0."""
        records = credits.selectExpr(
            *(f"bigint(NULL) AS {name}" for name in RECORD_KEY), "*"
        )
        writes = [
            lambda: self._credit_records.create(records, bucket_bytes),
            lambda: self._owners.create(credits, bucket_bytes),
            lambda: self._reports.create(reports, bucket_bytes),
            lambda: self._statistics.write(
                0, aggregate_credit_statistics(credits, reports)
            ),
        ]
        run_concurrently(self.spark, writes)
        self._commit(0, create_small_dataframe(self.spark, [], _LEDGER_SCHEMA))

    def credits(self) -> DataFrame:
        """Return the latest record for each credit."""
        return _get_latest_records(self._credit_records.read(self.version()))

    def reports(self) -> DataFrame:
        """Return the current monthly reports."""
        return self._reports.read(self.version())

    def statistics(self) -> DataFrame:
        """Return the current statistics per applicant and segment."""
        return self._statistics.read(self.version()).filter("segment IS NOT NULL")

    def applied(self) -> DataFrame:
        """Return the `archive_id` and content `digest` of every archive applied so far."""
        layer_dirs = list_complete_dirs(self.spark, f"{self.path}/applied/layer=*")
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*layer_dirs)

    def apply(self, archives: DataFrame) -> None:
        """Merge archives with new content and recompute statistics for the affected applicants.

        Credits are upserted. The highest `archive_id` takes precedence, then the last record in
        that archive, regardless of the order in which archives are applied. Reports are appended.
        """
        with scratch_table(self._unapplied(archives)) as new_archives:
            if new_archives.isEmpty():
                return
            version = self.version() + 1
            affected_credit_ids = self._append_records(
                archives.join(new_archives, "archive_id", "left_semi"), version
            )
            self._recompute(affected_credit_ids, version)
            self._commit(version, new_archives)

    def _append_records(self, archives: DataFrame, version: int) -> DataFrame:
        """Append the archives' valid records and return the distinct IDs of affected credits."""

        def append_valid_records(table: str, target: BucketedTable) -> DataFrame:
            return target.append(
                version, accepted(parse_table_archives(archives, table))
            )

        credits, reports = run_concurrently(
            self.spark,
            [
                lambda: append_valid_records("bureau", self._credit_records),
                lambda: append_valid_records("bureau_balance", self._reports),
            ],
        )
        self._owners.append(version, credits)
        return credits.select(CREDIT_ID).union(reports.select(CREDIT_ID)).distinct()

    def _recompute(self, affected_credit_ids: DataFrame, version: int) -> None:
        """Recompute statistics for all current and former owners of the affected credits.

        An applicant with no remaining credits gets a tombstone row that supersedes their old rows.
        """
        owners = (
            self._credit_records.look_up(affected_credit_ids, version)
            .select(APPLICANT_ID)
            .distinct()
        )
        with ExitStack() as stack:
            applicants = stack.enter_context(scratch_table(owners))
            ownership_history = self._owners.look_up(applicants, version)
            latest_records = _get_latest_records(
                self._credit_records.look_up(ownership_history, version)
            )
            credits = stack.enter_context(scratch_table(latest_records))
            statistics = aggregate_credit_statistics(
                credits, self._reports.look_up(credits, version)
            )
            self._statistics.write(
                version, applicants.join(statistics, APPLICANT_ID, "left")
            )

    def _unapplied(self, archives: DataFrame) -> DataFrame:
        """Return the lowest `archive_id` for each content digest that is not yet in the ledger."""
        file_names = ", ".join(
            literal(archive_name(table)) for table in ("bureau", "bureau_balance")
        )
        digests = archives.filter(
            f"file_name IN ({file_names}) AND content IS NOT NULL"
        ).selectExpr("archive_id", "sha2(content, 256) AS digest")
        deduplicated = aggregate(digests, ["digest"], {"archive_id": "min(archive_id)"})
        return deduplicated.join(self.applied(), "digest", "left_anti")

    def _commit(self, version: int, archives: DataFrame) -> None:
        save_table(archives, f"{self.path}/applied/layer={version}")
        mark_complete(self.spark, f"{self.path}/applied/layer={version}")

    @property
    def _credit_records(self) -> BucketedTable:
        ddl = f"archive_id bigint, record_no bigint, {SCHEMAS['bureau'].toDDL()}"
        return BucketedTable(self.spark, f"{self.path}/credits", ddl, CREDIT_ID)

    @property
    def _owners(self) -> BucketedTable:
        ddl = f"{APPLICANT_ID} bigint, {CREDIT_ID} bigint"
        return BucketedTable(self.spark, f"{self.path}/owners", ddl, APPLICANT_ID)

    @property
    def _reports(self) -> BucketedTable:
        ddl = SCHEMAS["bureau_balance"].toDDL()
        return BucketedTable(self.spark, f"{self.path}/reports", ddl, CREDIT_ID)

    @property
    def _statistics(self) -> LayeredTable:
        return LayeredTable(self.spark, f"{self.path}/statistics", [APPLICANT_ID])


def refresh_credit_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply deliveries to the credit store, creating it if needed, and return its statistics."""
    store = CreditStore(spark, f"{resolve_output_dir(spark, output_dir)}/credit_store")
    if store.version() < 0:
        store.create(*read_credits(spark, data_dir))
    store.apply(read_table(spark, data_dir, "csv_archives"))
    return store.statistics()


def _get_latest_records(records: DataFrame) -> DataFrame:
    recency_rank = f"row_number() OVER (PARTITION BY {CREDIT_ID} ORDER BY archive_id DESC, record_no DESC)"
    return (
        records.selectExpr("*", f"{recency_rank} AS _age")
        .filter("_age = 1")
        .drop("_age", *RECORD_KEY)
    )
