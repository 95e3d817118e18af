"""Two-stage sketch aggregation, which avoids shuffling all of a load's partial sketches to a single reducer."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, spark_partition_id

from tillhouse.tables import LOAD_DATE

NUM_SHARDS = 512


def group_by_load_and_shard(extracts: DataFrame) -> GroupedData:
    """Group by load date and shard. Each task still builds one sketch per load; merge the shards in a second stage."""
    return extracts.groupBy(
        LOAD_DATE, pmod(spark_partition_id(), NUM_SHARDS).alias("_lane")
    )
