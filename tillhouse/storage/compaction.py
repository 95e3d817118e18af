"""Compaction of the small files left by repeated appends to a Parquet table partitioned by one column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod

from tillhouse.storage.files import Folder
from tillhouse.storage.frames import content_digest, create_small_df

TARGET_FILE_BYTES = 128 * 2**20


class CompactionMismatchError(RuntimeError):
    """Raised when the rewritten rows don't match the originals, which are left in place."""


def compact(
    table: Folder, partition_column: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact only the partitions that have at least two files smaller than a quarter of ``target_bytes``.

    The partitions are rewritten in one job and validated against the original rows. Each is then swapped in by
    renaming, which requires exclusive access to the table. An interrupted run never loses or duplicates rows, and
    the next run completes it.

    Returns the paths of replaced folders that hold persistent data and must be deleted manually. They are no longer
    visible to readers.
    """
    table.finish_swaps()
    replaced_folders = []
    # Compacted files are smaller than their combined inputs, so the first pass can overestimate the file count.
    while file_counts := _plan_file_counts(table, partition_column, target_bytes):
        replaced_folders += _rewrite(table, partition_column, file_counts)
    return [folder.path for folder in replaced_folders if not folder.discard()]


def _plan_file_counts(
    table: Folder, partition_column: str, target_bytes: int
) -> dict[str, int]:
    """Return the target file count for each partition that needs compaction, always below its current count."""
    file_counts = {}
    for value, folder in table.partitions(partition_column).items():
        sizes = folder.data_files().values()
        if sum(4 * size < target_bytes for size in sizes) > 1:
            file_counts[value] = min(
                max(round(sum(sizes) / target_bytes), 1), len(sizes) - 1
            )
    return file_counts


def _rewrite(
    table: Folder, partition_column: str, file_counts: Mapping[str, int]
) -> list[Folder]:
    """Rewrite, validate and swap in the given partitions, returning the replaced folders.

    Rows are assigned to files by a hash of their source file path and row index, so duplicates are spread out too.
    """
    spark = table.spark
    partition_names = [f"{partition_column}={value}" for value in file_counts]
    plan_df = create_small_df(
        spark,
        zip(range(len(partition_names)), partition_names, file_counts.values()),
        "folder_ int, _name string, _files int",
    )
    source_df = spark.read.option("mergeSchema", "true").parquet(
        *((table / name).path for name in partition_names)
    )
    partition_name_expr = "url_decode(replace(element_at(split(_metadata.file_path, '/'), -2), '+', '%2B'))"
    salted_df = source_df.selectExpr(
        "*",
        f"{partition_name_expr} as _name",
        "xxhash64(_metadata.file_path, _metadata.row_index) as _lot",
    ).join(broadcast(plan_df), "_name")
    repartitioned_df = salted_df.repartitionByRange(
        sum(file_counts.values()), "folder_", pmod("_lot", "_files")
    )

    def compute_digests(df: DataFrame) -> dict:
        return dict(df.groupBy("folder_").agg(content_digest(source_df)).collect())

    with table.workspace() as workspace:
        staging_folder = workspace / "rows"
        output_df = repartitioned_df.drop("_name", "_files", "_lot")
        staging_folder.write(output_df, "folder_")
        staged_digests = compute_digests(
            spark.read.schema(output_df.schema).parquet(staging_folder.path)
        )
        if (
            staged_digests != compute_digests(salted_df)
            or sum(digest.row_count for digest in staged_digests.values())
            != source_df.count()
        ):
            raise CompactionMismatchError(
                f"the rewritten rows of {table.path} differ from the stored ones"
            )
        return [
            table.swap_in(name, (staging_folder / f"folder_={index}").create())
            for index, name in enumerate(partition_names)
        ]
