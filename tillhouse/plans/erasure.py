"""Erase customers' personal data from the history table, its quarantine and the customer mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.history.snapshots import catch_up
from tillhouse.history.store import History
from tillhouse.marts.publish import CUSTOMER_MART, rebuild_mart, get_mart_table
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.files import Folder
from tillhouse.storage.frames import union_with_table_name
from tillhouse.storage.lake import Lake
from tillhouse.tables import CUSTOMER


def erase_customers(
    lake: Lake, requests: DataFrame, customer_loads: DataFrame
) -> list[str]:
    """Redact every account whose ``customer_key`` is in ``requests``, now and in all future loads. Sales are retained.

    ``customer_loads`` are the raw loads merged so far, and are not modified. Each table is updated atomically,
    so an interrupted erasure leaves all tables readable, and repeating the call completes it.

    Returns the superseded folders that may still contain erased values. In a persistent lake, the erasure is complete
    only once the operator has removed them.
    """
    history = History(lake, CUSTOMER)
    mart = get_mart_table(lake, CUSTOMER_MART)
    history.erase(requests, customer_loads)
    history.register()
    if mart.latest().number:
        rebuild_mart(lake, CUSTOMER_MART, only_if_stale=True)
    superseded_paths = [*history.stored.unused_folders(), *mart.unused_folders()]
    return [path for path in superseded_paths if not Folder(lake.spark, path).discard()]


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all customer loads but the latest, erase the accounts in ``erasure_requests``, then merge the latest.

    Returns the union of the 'history', 'quarantine' and 'mart' datasets, with missing columns filled with null.
    """
    source = Extracts(spark, source_dir)
    lake = Lake.temporary(spark)
    history = History(lake, CUSTOMER)
    loads = source.raw("customer")
    load_dates = source.load_dates("customer")
    catch_up(source, lake, ["sales"])
    history.catch_up(loads, load_dates[:-1])
    rebuild_mart(lake, CUSTOMER_MART)
    erase_customers(
        lake, spark.read.parquet(f"{source_dir}/erasure_requests.parquet"), loads
    )
    history.catch_up(loads, load_dates)
    datasets = {
        "history": history.versions().drop("end_reason"),
        "quarantine": history.quarantine(),
        "mart": rebuild_mart(lake, CUSTOMER_MART, only_if_stale=True),
    }
    return union_with_table_name(datasets).withColumnRenamed(
        "table_name", "dataset_name"
    )
