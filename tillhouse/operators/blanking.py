"""Redact the rows of erased keys, keeping the key and treating their attributes as if they had always been null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.keys import is_complete_key
from tillhouse.functions.sql import quoted_names, named_columns
from tillhouse.operators.screening import (
    get_accepted_rows,
    get_rejected_rows,
    semi_join_keys,
    anti_join_keys,
)
from tillhouse.storage.frames import union_by_name
from tillhouse.tables import LOAD_DATE, SourceTable


def redact_attributes(rows: DataFrame, table: SourceTable) -> DataFrame:
    return rows.withColumns(
        {name: lit(None).cast(table.columns[name]) for name in table.attributes}
    )


def redact_loads(
    loads: DataFrame, erased_keys: DataFrame, table: SourceTable
) -> tuple[DataFrame, DataFrame]:
    """Redact erased keys in ``loads`` and return the rows to merge and the rows to quarantine directly.

    Redaction makes a key's rows identical, so conflicts for erased keys must be detected here, before redacting.
    """
    erased_rows, erased_keyless, unaffected = _split_erased_rows(
        loads, loads, erased_keys, table
    )
    load_key = [*table.key, LOAD_DATE]
    mergeable = unaffected.unionByName(
        redact_attributes(get_accepted_rows(erased_rows, load_key), table)
    )
    return mergeable, redact_attributes(
        get_rejected_rows(erased_rows, load_key).unionByName(erased_keyless), table
    )


def redact_quarantine(
    quarantine: DataFrame, loads: DataFrame, erased_keys: DataFrame, table: SourceTable
) -> DataFrame:
    """Redact erased keys in a stored quarantine, using its source ``loads`` to attribute rows without a key."""
    erased_rows, erased_keyless, unaffected = _split_erased_rows(
        quarantine, loads.unionByName(quarantine), erased_keys, table
    )
    return unaffected.unionByName(
        redact_attributes(erased_rows.unionByName(erased_keyless), table)
    )


def redact_versions(
    versions: DataFrame, erased_keys: DataFrame, table: SourceTable
) -> DataFrame:
    """Redact erased keys in stored versions. Redacted versions are identical, so contiguous ones are merged."""
    version_window = (
        f"over (partition by {quoted_names(table.key)} order by valid_from)"
    )
    merged_versions = (
        semi_join_keys(
            versions.select(*table.key, "valid_from", "valid_to"), erased_keys
        )
        .selectExpr(
            "*", f"int(not lag(valid_to) {version_window} <=> valid_from) as _starts"
        )
        .selectExpr("*", f"sum(_starts) {version_window} as _run")
        .groupBy(*table.key, "_run")
        .agg(
            *named_columns(
                valid_from="min(valid_from)", valid_to="max_by(valid_to, valid_from)"
            )
        )
        .selectExpr(
            "* except (_run)", "if(valid_to is null, null, 'deleted') as end_reason"
        )
    )
    return union_by_name([anti_join_keys(versions, erased_keys), merged_versions])


def _split_erased_rows(
    rows: DataFrame, loads: DataFrame, erased_keys: DataFrame, table: SourceTable
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split into rows with erased keys, keyless rows with the attributes of such a row in the same load, and the rest."""
    keyed = rows.filter(is_complete_key(table.key))
    keyless = rows.filter(f"not {is_complete_key(table.key)}")
    erased_values = semi_join_keys(loads, erased_keys).select(
        *table.attributes, LOAD_DATE
    )
    unaffected = anti_join_keys(keyed, erased_keys).unionByName(
        anti_join_keys(keyless, erased_values)
    )
    return (
        semi_join_keys(keyed, erased_keys),
        semi_join_keys(keyless, erased_values),
        unaffected,
    )
