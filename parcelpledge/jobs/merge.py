"""Update the final table incrementally by merging batches of source data (deliveries) into it.

Three state tables next to the final table hold everything a batch needs from earlier batches:

- ``events``: each event id, the attempt it first reported and whether it has been duplicated;
- ``ledger``: the currently valid attempts, as described in ``operators.deltas``;
- ``labels``: each shipment id's booking and bill, where unique, and its attempt summary.

All four tables are bucketed by key, so only the incoming batch is shuffled. Historical scans and
earlier batches are never re-read.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpledge.jobs.extract import read_sources
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators import cleaning, delivery, deltas, liability
from parcelpledge.operators.deltas import Inputs
from parcelpledge.schemas import BOOKING_TABLES, FINAL_SHIPMENTS, SOURCE_TABLES, TABLES
from parcelpledge.session import cached, run_concurrently
from parcelpledge.sources.keyed_table import KeyedTable, diff_snapshots
from parcelpledge.sources.scratch import materialize, working_tables
from parcelpledge.sources.tables import empty_dataframe, read_tables, write_table


@dataclass(frozen=True)
class MergedFinal:
    """The final table, built from an initial snapshot and the batches merged since.

    The initial tables come from folder ``source``, defaulting to the root's typed zone. They are
    read once, with the first batch. Bookings and bills are upserted by shipment id, while scans
    are appended.
    """

    spark: SparkSession
    root: str
    source: str | None = None

    @cached_property
    def table(self) -> KeyedTable:
        """The stored table. Its version is the id of the last merged batch."""
        return self._keyed("final", FINAL_SHIPMENTS)

    def open(self) -> None:
        """Initialize the final table and its state from the initial snapshot, if needed."""
        if self.table.version >= 0:
            return
        initial = Inputs(
            *read_sources(self.spark, self.root, self.source, *SOURCE_TABLES)
        )
        self._events.create(_event_ids(initial.scan_events))
        entries = deltas.build_ledger_entries(self._events.read(), initial.scan_events)

        def create_labels() -> None:
            self._labels.create(_build_initial_labels(initial, entries))

        create_ledger = partial(
            self._ledger.create, deltas.build_ledger_changes(entries, 0)
        )
        run_concurrently(self.spark, [create_labels, create_ledger])
        self.table.create(_build_final_rows(self._labels.read()))

    def merge(self, batch_id: int, batch: Inputs) -> DataFrame:
        """Merge a batch and return the resulting inserts, updates and deletes.

        Batch ids start at 1. Retrying an interrupted merge resumes from the rows it had staged,
        and retrying a completed one only returns its changes again.
        """
        if self._labels.awaits(batch_id):
            folder = Zones(self.root).delivery(batch_id)
            if self._events.awaits(batch_id):
                tables = batch._asdict().items()
                writes = [partial(write_table, df, folder, name) for name, df in tables]
                run_concurrently(self.spark, [self.open, *writes])
            with working_tables(self.spark), ExitStack() as stack:
                cache_contexts = map(
                    cached, read_tables(self.spark, folder, *SOURCE_TABLES)
                )
                staged = Inputs._make(map(stack.enter_context, cache_contexts))
                entries = stack.enter_context(
                    cached(self._note_events(staged.scan_events, batch_id))
                )
                self._apply(staged, entries, batch_id)
        return self.table.changes(batch_id)

    def _note_events(self, scans: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the scans' event ids and return the resulting ledger entries."""
        self._events.upsert(
            _changed_ids(_event_ids(scans), self._events.read(only=scans)), batch_id
        )
        return deltas.build_ledger_entries(self._events.changes(batch_id), scans)

    def _apply(self, batch: Inputs, entries: DataFrame, batch_id: int) -> None:
        """Commit each table in turn. Each depends only on its own prior rows and earlier steps."""
        id_dfs = (
            df.select("shipment_id") for df in (batch.shipments, batch.billing, entries)
        )
        affected_ids = reduce(DataFrame.union, id_dfs).dropna().distinct()
        steps = [
            lambda: materialize(self._labels.read(only=affected_ids), "labels_before"),
            lambda: self._ledger.apply(
                deltas.build_ledger_changes(entries, batch_id), batch_id
            ),
        ]
        before, _ = run_concurrently(self.spark, steps)
        upserted = _upsert_labels(
            affected_ids.join(before, "shipment_id", "left"), batch
        )
        after = materialize(
            deltas.apply_ledger_entries(upserted, entries, self._ledger), "labels_after"
        )

        changes = diff_snapshots(
            _build_final_rows(before), _build_final_rows(after), "shipment_id"
        )
        self.table.apply(changes, batch_id)
        self._labels.upsert(after, batch_id)

    @cached_property
    def _events(self) -> KeyedTable:
        return self._keyed("events", _event_ids(self._nothing.scan_events).schema)

    @cached_property
    def _labels(self) -> KeyedTable:
        attempts = delivery.get_attempts(self._nothing.scan_events)
        return self._keyed(
            "labels", _build_initial_labels(self._nothing, attempts).schema
        )

    @cached_property
    def _ledger(self) -> KeyedTable:
        return deltas.ledger_table(self.spark, Zones(self.root).merged("ledger"))

    @cached_property
    def _nothing(self) -> Inputs:
        return Inputs._make(
            empty_dataframe(self.spark, TABLES[name]) for name in SOURCE_TABLES
        )

    def _keyed(self, name: str, schema: StructType) -> KeyedTable:
        key = schema.names[:1]
        return KeyedTable(
            self.spark, Zones(self.root).merged(name), schema, key, bucket_by=key
        )


def _event_ids(scans: DataFrame) -> DataFrame:
    """Return each event id with its ``attempt``, or flagged as ``withdrawn`` if duplicated."""
    is_duplicate = F.count("*") > 1
    attempt = F.when(~is_duplicate, F.any_value("attempt")).alias("attempt")
    return (
        deltas.extract_event_attempts(scans)
        .groupBy("event_id")
        .agg(attempt, is_duplicate.alias("withdrawn"))
    )


def _changed_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new event ids, plus newly duplicated ids with their original attempt."""
    before = existing.select(
        "event_id", F.struct("attempt", "withdrawn").alias("before")
    )
    joined = incoming.join(before, "event_id", "left").where(
        ~F.col("before.withdrawn").eqNullSafe(True)
    )
    is_known = F.isnotnull("before")
    return joined.select(
        "event_id",
        F.when(is_known, F.col("before.attempt"))
        .otherwise(F.col("attempt"))
        .alias("attempt"),
        (is_known | F.col("withdrawn")).alias("withdrawn"),
    )


def _rows_by_label(df: DataFrame, struct_col: str) -> DataFrame:
    """Return each non-null shipment id with its row in ``struct_col``, or null if duplicated."""
    row = F.any_value(
        F.struct(*(column for column in df.columns if column != "shipment_id"))
    )
    unique_row = F.when(F.count("*") == 1, row).alias(struct_col)
    return df.where(F.isnotnull("shipment_id")).groupBy("shipment_id").agg(unique_row)


def _build_initial_labels(initial: Inputs, attempts: DataFrame) -> DataFrame:
    dfs = [_rows_by_label(getattr(initial, table), table) for table in BOOKING_TABLES]
    dfs.append(delivery.summarise_attempts(attempts))
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    agg_exprs = (F.any_value(name, True).alias(name) for name in unioned.columns[1:])
    return unioned.groupBy("shipment_id").agg(*agg_exprs)


def _upsert_labels(labels: DataFrame, batch: Inputs) -> DataFrame:
    """Overwrite each shipment's booking and bill with those in the batch, where present."""
    for table in BOOKING_TABLES:
        updates = _rows_by_label(getattr(batch, table), "stated").withColumn(
            "is_stated", F.lit(True)
        )
        latest = F.when(F.col("is_stated"), F.col("stated")).otherwise(F.col(table))
        labels = labels.join(updates, "shipment_id", "left").withColumn(table, latest)
        labels = labels.drop("stated", "is_stated")
    return labels


def _build_final_rows(labels: DataFrame) -> DataFrame:
    """Build the fact table rows for shipments with a valid booking."""
    flattened = labels.where(F.isnotnull("shipments")).select(
        "*", "shipments.*", "billing.*"
    )
    valid = flattened.where(~cleaning.promised_before_booking().eqNullSafe(True))
    with_liability = liability.calculate_credit_liability(liability.with_outcome(valid))
    return with_liability.select(*FINAL_SHIPMENTS.names)
