"""Load historical imports and new bookings into the operational tables.

A load first stores the validation result of every candidate row, including rejected rows. It then
writes the accepted bookings and bills to its own folder and publishes both atomically with one
commit marker. Each table is the union of its seed and the published loads, so readers never see a
partial load. A load interrupted after validation is completed before the next load is validated
or a snapshot is taken. Run one load at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.jobs.extract import parse_csv_folder, read_typed, store_parsed
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import admission
from parcelpledge.schemas import BOOKING_TABLES, TABLES
from parcelpledge.session import run_concurrently, use_utc
from parcelpledge.sources import filesystem
from parcelpledge.sources.tables import (
    empty_dataframe,
    read_table,
    replace_parquet,
    table_path,
    write_table,
)

# Maps each kind of validation result to the tables that receive its accepted rows.
_TARGET_TABLES = {
    "shipments": ("shipments",),
    "billing": ("billing",),
    "requests": BOOKING_TABLES,
}


@dataclass(frozen=True)
class OperationalStore:
    """The system of record for bookings and bills under a storage root."""

    spark: SparkSession
    root: str

    def read(self, table: str) -> DataFrame:
        """Read the current ``shipments`` or ``billing`` table; empty until seeded or loaded."""
        return self._read(self._published_loads(), table)

    def snapshot(self) -> Callable[[str], DataFrame]:
        """Complete interrupted loads and return a table reader isolated from later loads."""
        if not filesystem.exists(self.spark, self._folder):
            raise filesystem.Unfinished(
                f"{self._folder} is missing; seed or load it first."
            )
        self._finish_stopped_loads()
        return partial(self._read, self._published_loads())

    def create_from(self, source: str) -> None:
        """Seed the store with a copy of the two tables in folder ``source``.

        Resumes an interrupted copy, but never overwrites a committed table.
        """
        missing = [
            table
            for table in BOOKING_TABLES
            if not filesystem.is_committed(self.spark, table_path(self._folder, table))
        ]
        if not missing:
            raise FileExistsError(
                f"{self._folder} already holds the operational tables."
            )

        def copy_table(table: str) -> None:
            write_table(read_table(self.spark, source, table), self._folder, table)

        run_concurrently(self.spark, (partial(copy_table, table) for table in missing))

    def import_history(
        self,
        load: str,
        shipment_files: str,
        billing_files: str,
        multi_line: bool = False,
    ) -> DataFrame:
        """Import two folders of CSV exports and return the outcome of each parsed row.

        ``load`` is the idempotency key: a rerun inserts nothing and returns the same outcomes.
        The files are extracted into the load's folder, along with any malformed lines.
        """
        folder = f"{self._loads}/{load}"

        def extract_table(table: str, csv_folder: str) -> None:
            store_parsed(
                parse_csv_folder(self.spark, csv_folder, table, multi_line),
                table,
                folder,
            )

        def validate_table(
            table: str, parent_ids: DataFrame | None = None
        ) -> DataFrame:
            candidates = read_typed(self.spark, folder, table)
            return admission.validate_import(candidates, self.read(table), parent_ids)

        def validate_bookings() -> DataFrame:
            exports = zip(BOOKING_TABLES, (shipment_files, billing_files))
            run_concurrently(
                self.spark, (partial(extract_table, *export) for export in exports)
            )
            return validate_table("shipments")

        def validate_bills() -> DataFrame:
            shipment_dfs = (self.read("shipments"), self._accepted(load, "shipments"))
            id_dfs = (df.select("shipment_id") for df in shipment_dfs)
            return validate_table("billing", DataFrame.union(*id_dfs))

        bookings, bills = self._run(
            load, shipments=validate_bookings, billing=validate_bills
        )
        outcomes = (
            df.select(F.lit(table).alias("table_name"), "shipment_id", "outcome")
            for table, df in zip(BOOKING_TABLES, (bookings, bills))
        )
        return DataFrame.union(*outcomes)

    def take_bookings(
        self,
        load: str,
        requests: DataFrame,
        rate_card: DataFrame,
        fuel_index: DataFrame,
    ) -> DataFrame:
        """Insert valid requests with their promised date and bill, and return every outcome.

        ``load`` is the idempotency key: a rerun inserts nothing and returns the same outcomes.
        """

        def validate() -> DataFrame:
            id_dfs = (
                self.read(table).select("shipment_id") for table in BOOKING_TABLES
            )
            existing_ids = DataFrame.union(*id_dfs)
            return admission.validate_requests(
                requests, existing_ids, rate_card, fuel_index
            )

        is_inserted = F.col("outcome") == admission.INSERTED
        derived_cols = ("promised_delivery_date", "total_billed")
        [results] = self._run(load, requests=validate)
        return results.select(
            "request_id",
            "shipment_id",
            "outcome",
            *(F.when(is_inserted, F.col(name)).alias(name) for name in derived_cols),
        )

    @property
    def _folder(self) -> str:
        return Zones(self.root).operational

    @property
    def _loads(self) -> str:
        return f"{self._folder}/loads"

    def _run(self, load: str, **validators: Callable[[], DataFrame]) -> list[DataFrame]:
        """Validate and publish the load unless already done, and return the stored results."""
        self._finish_stopped_loads()
        if not all(self._is_decided(load, kind) for kind in validators):
            if load in self._published_loads():
                raise FileExistsError(f"{load} already names a load of another kind.")
            for kind, validate in validators.items():
                replace_parquet(validate(), self._verdicts(load, kind))
            self._publish(load)
        return [
            self.spark.read.parquet(self._verdicts(load, kind)) for kind in validators
        ]

    def _published_loads(self) -> list[str]:
        return filesystem.list_subfolders(self.spark, f"{self._folder}/published")

    def _read(self, loads: list[str], table: str) -> DataFrame:
        paths = [table_path(f"{self._loads}/{load}", table) for load in loads]
        seed_paths = [table_path(self._folder, name) for name in BOOKING_TABLES]
        if any(filesystem.exists(self.spark, seed_path) for seed_path in seed_paths):
            for seed_path in seed_paths:
                filesystem.require_committed(self.spark, seed_path)
            paths.append(table_path(self._folder, table))
        if not paths:
            return empty_dataframe(self.spark, TABLES[table])
        return use_utc(self.spark).read.schema(TABLES[table]).parquet(*paths)

    def _finish_stopped_loads(self) -> None:
        started_loads = filesystem.list_subfolders(self.spark, self._loads)
        for load in sorted(set(started_loads) - set(self._published_loads())):
            self._publish(load)

    def _verdicts(self, load: str, kind: str) -> str:
        return f"{self._loads}/{load}/{kind}"

    def _is_decided(self, load: str, kind: str) -> bool:
        """Check for committed validation results. An import's bookings also require its bills."""
        last_kind = "billing" if kind == "shipments" else kind
        return filesystem.is_committed(self.spark, self._verdicts(load, last_kind))

    def _accepted(self, load: str, kind: str) -> DataFrame:
        return admission.filter_accepted(
            self.spark.read.parquet(self._verdicts(load, kind))
        )

    def _publish(self, load: str) -> None:
        """Atomically publish a load's accepted rows to both tables, if validation has finished."""
        kinds = [kind for kind in _TARGET_TABLES if self._is_decided(load, kind)]
        if not kinds:
            return
        for table in BOOKING_TABLES:
            [kind] = (kind for kind in kinds if table in _TARGET_TABLES[kind])
            write_table(self._accepted(load, kind), f"{self._loads}/{load}", table)
        filesystem.mark_committed(self.spark, f"{self._folder}/published/{load}")
