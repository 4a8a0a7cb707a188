"""Rebuild entry point: ingest new JSON, register the bronze tables, and rebuild the history tables from them."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from ledgerhouse.plans.bronze import get_bronze_table_name, land_json, register_bronze
from ledgerhouse.plans.history_table import HISTORIES, HistoryTable
from ledgerhouse.plans.steps import LoadHook
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.session import run_in_parallel, utc_now
from ledgerhouse.sources.feeds import Sources

log = logging.getLogger(__name__)


def run_rebuild(
    warehouse: Warehouse,
    sources: Sources,
    json_stream: DataFrame | None = None,
    tables: Iterable[str] = tuple(HISTORIES),
    before_load: Sequence[LoadHook] = (),
    after_load: Sequence[LoadHook] = (),
    reset_bookmark: bool = False,
    run_time: datetime | None = None,
    business_date: date | None = None,
) -> None:
    """Ingest new files from `json_stream`, if given, then fully rebuild `tables` from bronze and publish them.

    `sources` locates each feed's Parquet files, and `warehouse` defines the catalog and schema for each layer.
    Load hooks run before and after each table's load. A failing stage raises before the next one starts.
    Every stage is idempotent, so an interrupted rebuild can be resumed by rerunning it.
    """
    run_time = run_time or utc_now()
    load_date = business_date or run_time.date()
    histories = [HISTORIES[name] for name in dict.fromkeys(tables)]

    def rebuild(table: HistoryTable) -> None:
        for hook in before_load:
            hook(table, load_date)
        table.initial_load(
            warehouse.spark.table(get_bronze_table_name(warehouse, table.history.feed))
        )
        table.publish()
        for hook in after_load:
            hook(table, load_date)

    with warehouse.run():
        if json_stream is not None:
            log.info("landing new files")
            land_json(warehouse, json_stream, reset_bookmark)
        log.info("registering bronze")
        register_bronze(warehouse, sources)
        log.info("rebuilding the histories")
        run_in_parallel(
            warehouse.spark,
            rebuild,
            [HistoryTable(warehouse, history, run_time) for history in histories],
        )
