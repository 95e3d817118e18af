"""Detect truncated or duplicated extracts from their row counts.

Column rules cannot detect missing rows, but a snapshot treats every missing key as deleted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_all_raw_loads
from tillhouse.storage.frames import union_with_table_name
from tillhouse.tables import LOAD_DATE

MAX_LOSS_PERCENT = 5
MAX_GAIN_PERCENT = 25


def check_load_volumes(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the row counts of consecutive loads; ``verdict`` is 'first', 'shrunk', 'swollen' or 'usual'."""
    loads = union_with_table_name(
        {name: df.select(LOAD_DATE) for name, df in extracts.items()}
    )
    row_counts = loads.groupBy("table_name", LOAD_DATE).agg(
        *named_columns(row_count="count(*)")
    )
    table_window = f"over (partition by table_name order by {LOAD_DATE})"
    compared_df = row_counts.select(
        "*",
        *named_columns(
            previous_row_count=f"lag(row_count) {table_window}",
            days_since_previous=f"datediff({LOAD_DATE}, lag({LOAD_DATE}) {table_window})",
        ),
    )
    return compared_df.selectExpr(
        "*",
        "case when previous_row_count is null then 'first' "
        f"when 100 * row_count < {100 - MAX_LOSS_PERCENT} * previous_row_count then 'shrunk' "
        f"when 100 * row_count > {100 + MAX_GAIN_PERCENT} * previous_row_count then 'swollen' "
        "else 'usual' end as verdict",
    )


def source_load_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each load's row count and days since the previous load, flagging drops over 5% and increases over 25%."""
    return check_load_volumes(read_all_raw_loads(spark, source_dir))
