"""Single-shuffle grouping for keys that are not skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.sql import quoted_names, named_columns
from tillhouse.session import shuffle_partitions

MOST_FAIR_SHARES = 2


def repartition_if_balanced(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``rows`` by ``key`` unless a partition would exceed twice the mean size.

    A distinct count needs two shuffles, which spreads out hot keys but moves small groups twice. After repartitioning
    it needs none. Measuring partition sizes takes an extra scan of the key, so ``rows`` should be cheap to re-read.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_sizes = rows.groupBy(
        *named_columns(task=f"pmod(hash({quoted_names(key)}), {num_partitions})")
    ).count()
    (is_balanced,) = partition_sizes.selectExpr(
        f"max(count) * {num_partitions} <= {MOST_FAIR_SHARES} * sum(count)"
    ).first()
    return rows.repartition(*key) if is_balanced else rows
