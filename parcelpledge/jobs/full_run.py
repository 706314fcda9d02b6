"""Full batch pipeline, from raw files to a table registered for SQL queries."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.jobs.extract import run_extract
from parcelpledge.jobs.load import run_load
from parcelpledge.jobs.transform import run_transform
from parcelpledge.jobs.zones import Zones
from parcelpledge.operators.liability import SuccessPolicy
from parcelpledge.sources.final_table import read_final, register_final

log = logging.getLogger(__name__)

STAGES = ("extract", "transform", "load", "register")

Stages = Mapping[str, Callable[[], object]]


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Later stages are not started."""

    def __init__(self, stage: str):
        super().__init__(f"The {stage} stage failed; later stages were not started.")
        self.stage = stage


def run_stages(stages: Stages) -> None:
    """Run the named stages in order, stopping at the first failure."""
    for name, stage in stages.items():
        log.info("Starting the %s stage", name)
        try:
            stage()
        except Exception as error:
            raise StageFailed(name) from error


def build_stages(
    spark: SparkSession,
    root: str,
    table: str,
    policy: SuccessPolicy = SuccessPolicy.QUARANTINE,
    multi_line: bool = False,
) -> Stages:
    """Build a callable for each of the ``STAGES``, from the raw zone to the registered ``table``."""
    return {
        "extract": lambda: run_extract(spark, root, multi_line),
        "transform": lambda: run_transform(spark, root),
        "load": lambda: run_load(spark, root, policy),
        "register": lambda: register_final(spark, Zones(root).final, table),
    }


def run_all(
    spark: SparkSession,
    root: str,
    table: str = "final_shipments",
    policy: SuccessPolicy = SuccessPolicy.QUARANTINE,
    start_at: str = STAGES[0],
    multi_line: bool = False,
) -> DataFrame:
    """Extract, transform, load and register the result as ``table``, then return the stored table.

    Each stage rebuilds its outputs from the previous stage, so an interrupted run is safe to
    retry. Pass ``StageFailed.stage`` as ``start_at`` to skip the stages that already completed.
    """
    stages = build_stages(spark, root, table, policy, multi_line)
    run_stages({name: stages[name] for name in STAGES[STAGES.index(start_at) :]})
    return read_final(spark, Zones(root).final)
