"""Six data quality checks that split tables into clean rows and quarantined rows with reasons.

Every check runs against the uncleaned tables. Bills and scans of a quarantined shipment are
therefore not orphans, and a row that fails two checks is listed once for each.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.scans import scan_time
from parcelpledge.operators import keys
from parcelpledge.sources.scratch import materialize
from parcelpledge.sources.tables import ZSTD_OPTIONS

# Quarantine reasons, in the wording used by the people who review quarantined rows.
DUPLICATE = "duplicate"
ORPHANED = "orphaned"
BAD_PROMISE = "incorrect delivery date"

RowFilter = Callable[[DataFrame], DataFrame]


def promised_before_booking() -> Column:
    """Return whether the promised delivery date precedes the booking date."""
    return F.col("promised_delivery_date") < F.to_date("booking_timestamp")


def _with_quarantine_reasons(
    rows: DataFrame, violations: dict[str, Column]
) -> DataFrame:
    """Return each row once per failed check, with the check's name as ``quarantine_reason``."""
    reasons = [F.when(condition, reason) for reason, condition in violations.items()]
    return (
        rows.where(F.coalesce(*reasons).isNotNull())
        .withColumn("quarantine_reason", F.explode(F.array(*reasons)))
        .dropna(subset="quarantine_reason")
    )


class KeyCheckResult:
    """Bills or scans, with their duplicate keys and orphaned shipment ids.

    The key sets are computed in one pass and shared by all derived outputs. ``unseen`` holds the
    booked shipment ids with no matching row. See ``keys.check_keys`` for ``hash_first``.
    """

    def __init__(
        self, rows: DataFrame, key: str, shipments: DataFrame, hash_first: bool = False
    ):
        self.all_rows = rows
        self.rows = rows
        self.shipments = shipments
        self.repeated, self.unbooked, self.unseen = keys.check_keys(
            rows, key, shipments, "shipment_id", hash_first
        )
        self._stored: DataFrame | None = None

    @property
    def busy_labels(self) -> dict:
        """Hot keys: the shipment ids with too many rows for one task."""
        return self.unbooked.hot

    def narrow(self, condition: Column, prepare: RowFilter = lambda rows: rows) -> None:
        """Keep only rows that fail a check or match ``condition``, materialized with their flags.

        A job with several outputs then reads and joins the whole table only once more. ``prepare``
        can add columns that ``condition`` needs.
        """
        filtered = prepare(self._marked()).where(
            F.col("is_copy") | F.col("is_orphan") | condition
        )
        columns = self.rows.columns
        flagged = filtered.select(*columns, "is_copy", "is_orphan")
        self._stored = materialize(flagged, "checked_rows", **ZSTD_OPTIONS)
        self.rows = self._stored.select(*columns)

    def quarantine(self) -> DataFrame:
        """Return the rows that fail a check, once per quarantine reason."""
        violations = {ORPHANED: F.col("is_orphan"), DUPLICATE: F.col("is_copy")}
        return _with_quarantine_reasons(self._marked(), violations).drop(
            "is_orphan", "is_copy"
        )

    def clean(self, row_filter: RowFilter = lambda rows: rows) -> DataFrame:
        """Return the rows selected by ``row_filter`` that pass both checks.

        The filter is applied first, as the optimizer doesn't push filters down past a salted join.
        """
        if self._stored:
            return row_filter(self._stored_where("NOT is_copy AND NOT is_orphan"))
        return self.unbooked.without(self.repeated.without(row_filter(self.rows)))

    def orphans(self) -> DataFrame:
        """Return the rows whose shipment id has no booking."""
        return (
            self._stored_where("is_orphan")
            if self._stored
            else self.unbooked.only(self.rows)
        )

    def _marked(self) -> DataFrame:
        if self._stored:
            return self._stored
        return self.unbooked.mark(self.repeated.mark(self.rows, "is_copy"), "is_orphan")

    def _stored_where(self, condition: str) -> DataFrame:
        return self._stored.where(condition).select(*self.rows.columns)


def check_scans(
    scans: DataFrame, shipments: DataFrame, hash_first: bool = False
) -> KeyCheckResult:
    """Check scans for duplicate event ids and orphaned shipment ids."""
    return KeyCheckResult(scans, "event_id", shipments, hash_first)


def check_billing(billing: DataFrame, shipments: DataFrame) -> KeyCheckResult:
    """Check bills for duplicate and orphaned shipment ids."""
    return KeyCheckResult(billing, "shipment_id", shipments)


def find_duplicate_shipment_ids(shipments: DataFrame) -> keys.FailedKeys:
    """Return the shipment ids that appear in more than one booking."""
    return keys.find_duplicate_keys(shipments, "shipment_id")


def quarantine_shipments(
    shipments: DataFrame, duplicate_ids: keys.FailedKeys | None = None
) -> DataFrame:
    """Return bookings with a duplicate id or a promised date before the booking date."""
    flagged = (duplicate_ids or find_duplicate_shipment_ids(shipments)).mark(
        shipments, "is_copy"
    )
    violations = {DUPLICATE: F.col("is_copy"), BAD_PROMISE: promised_before_booking()}
    return _with_quarantine_reasons(flagged, violations).drop("is_copy")


def quarantine_billing(
    billing: DataFrame, shipments: DataFrame, check_result: KeyCheckResult | None = None
) -> DataFrame:
    """Return bills with an orphaned or duplicate shipment id."""
    return (check_result or check_billing(billing, shipments)).quarantine()


def quarantine_scans(scans: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return scans with an orphaned shipment id or a duplicate event id."""
    return check_scans(scans, shipments).quarantine()


def clean_shipments(
    shipments: DataFrame, duplicate_ids: keys.FailedKeys | None = None
) -> DataFrame:
    """Return bookings with a unique id, excluding those promised before their booking date.

    The result is partitioned by id, ready for a join. Passing ``duplicate_ids`` from
    ``find_duplicate_shipment_ids`` filters without repartitioning instead, which is cheaper if the
    result is only written out.
    """
    if duplicate_ids:
        unique_shipments = duplicate_ids.without(
            shipments.where(F.isnotnull("shipment_id"))
        )
    else:
        unique_shipments = keys.keep_unique_key_rows(shipments, "shipment_id")
    return unique_shipments.where(~promised_before_booking().eqNullSafe(True))


def clean_billing(
    billing: DataFrame, shipments: DataFrame, check_result: KeyCheckResult | None = None
) -> DataFrame:
    """Return bills with a unique, booked shipment id. Passing ``check_result`` avoids regrouping."""
    if check_result:
        return check_result.clean()
    booked_ids = keys.distinct_keys(shipments, "shipment_id")
    return keys.keep_unique_key_rows(billing, "shipment_id").join(
        booked_ids, "shipment_id", "left_semi"
    )


def clean_scans(scans: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return scans of known shipments, dropping every row with a duplicate event id."""
    return check_scans(scans, shipments).clean()


def _keep_earliest_scans(scans: DataFrame) -> DataFrame:
    return keys.keep_first(
        scans.withColumn("time", scan_time()), "event_id", ["time"]
    ).drop("time")


def scans_keep_first(scans: DataFrame, shipments: DataFrame) -> DataFrame:
    """Drop orphans, then keep the earliest scan per event id (the analysts' less strict cleaning)."""
    return _keep_earliest_scans(
        keys.find_orphan_keys(scans, shipments, "shipment_id").without(scans)
    )


class DeduplicatedScans(KeyCheckResult):
    """Subsets of the ``deduplicate_scans`` result, without regrouping all scans for each one.

    Duplicate event ids are rare. Their non-orphaned ``copies`` are found and resolved once, and the
    clean scans can then be filtered on read.
    """

    def __init__(self, scans: DataFrame, shipments: DataFrame):
        super().__init__(scans, "event_id", shipments)

    @cached_property
    def copies(self) -> DataFrame:
        """The scans of booked shipments whose event id is duplicated in the full scan table."""
        if self._stored:
            return materialize(
                self._stored_where("is_copy AND NOT is_orphan"), "scan_copies"
            )
        return materialize(
            self.unbooked.without(self.repeated.only(self.rows)), "scan_copies"
        )

    @property
    def first_copies(self) -> DataFrame:
        """The earliest scan per event id in ``copies``."""
        return _keep_earliest_scans(self.copies)

    def where(self, condition: Column) -> DataFrame:
        """Return the deduplicated scans that match ``condition``."""
        unique_scans = self.clean(lambda rows: rows.where(condition))
        return unique_scans.unionByName(self.first_copies.where(condition))

    def of_shipments(self, shipment_ids: DataFrame) -> DataFrame:
        """Return all deduplicated scans for the booked ``shipment_ids``, even after ``narrow``."""
        unique_scans = self.repeated.without(
            keys.semi_join(self.all_rows, shipment_ids, "shipment_id")
        )
        return unique_scans.unionByName(
            keys.semi_join(self.first_copies, shipment_ids, "shipment_id")
        )
