"""Directory layout of the data zones under a storage root."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Zones:
    """Paths under one storage root, which may be on any file system that Spark can access."""

    root: str

    @property
    def inbox(self) -> str:
        """Input for the end-to-end pipeline: requests, prices, scans and historical exports."""
        return f"{self.root}/inbox"

    def raw(self, table: str) -> str:
        """Raw files: CSV for ``shipments`` and ``billing``, JSON for ``scan_events``."""
        return f"{self.root}/raw/{table}"

    @property
    def scan_history(self) -> str:
        """Backfilled scans as gzipped JSON Lines, next to the feed's hourly partitions."""
        return f"{self.raw('scan_events')}/history"

    @property
    def landing(self) -> str:
        """Feed lines stored by the landing stream."""
        return f"{self.root}/raw/landing"

    def typed(self, table: str) -> str:
        """A source table as Parquet: ``part=records``, or ``part=unreadable`` if malformed."""
        return f"{self.root}/typed/{table}"

    @property
    def transformed(self) -> str:
        """Quarantine tables, cleaned tables, first attempts and deliveries."""
        return f"{self.root}/transformed"

    @property
    def final(self) -> str:
        """The shipment fact table."""
        return f"{self.root}/final"

    @property
    def final_as_of(self) -> str:
        """The latest booking timestamp in the fact table's source data, including invalid rows."""
        return f"{self.root}/final_as_of"

    def merged(self, name: str) -> str:
        """The incrementally merged ``final`` table, or one of its state tables."""
        return f"{self.root}/merged/{name}"

    def delivery(self, batch_id: int) -> str:
        """The typed rows of one merged batch."""
        return f"{self.root}/merged/deliveries/{batch_id}"

    @property
    def operational(self) -> str:
        """The system of record for bookings and bills."""
        return f"{self.root}/operational"

    def staging(self, table: str) -> str:
        """CSV files staged between the operational tables and the warehouse."""
        return f"{self.root}/staging/{table}"

    @property
    def warehouse(self) -> str:
        """The warehouse's copies of bookings and bills."""
        return f"{self.root}/warehouse"

    def silver(self, name: str) -> str:
        """A CSV output of the silver cleaning job."""
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        """A published report or forecast, as Parquet."""
        return f"{self.root}/gold/{name}"

    def model(self, name: str, version: str) -> str:
        """One trained version of a model."""
        return f"{self.root}/models/{name}/{version}"

    def preview(self, table: str) -> str:
        """The first few rows of a table, for manual inspection."""
        return f"{self.root}/previews/{table}"

    def series(self, name: str) -> str:
        """Monthly liability time series for an external forecaster."""
        return f"{self.root}/series/{name}"
