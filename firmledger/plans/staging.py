"""Staging layer: load delimited files into string-typed tables, fully overwriting each one."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmledger.filesystem import escape_glob
from firmledger.operators.combine import union_by_name
from firmledger.plans.warehouse import Warehouse
from firmledger.runtime import (
    SHUFFLED_HASH_JOIN_SETTINGS,
    Scratch,
    use_default_settings,
    run_concurrently,
)
from firmledger.sources.file_lines import (
    validate_lines,
    get_valid_line_rows,
    read_lines,
    get_skipped_lines,
)
from firmledger.sources.folders import read_csv_folder
from firmledger.sources.schemas import FINANCE, HEADCOUNT, REGISTER, SOURCES, Source
from firmledger.sources.tables import Table


def get_staging_table(warehouse: Warehouse, source: Source) -> Table:
    """Return the staging table for a source."""
    return warehouse.table("stg", source.name)


def quarantine_lines(
    warehouse: Warehouse, judged: DataFrame, sources: Sequence[Source]
) -> DataFrame:
    """Write skipped lines to the quarantine table, overwriting the given sources' partitions."""
    table = warehouse.table("quarantine", "file_lines", partition_by="source_name")
    return table.replace(get_skipped_lines(judged), [source.name for source in sources])


def stage_lines(
    warehouse: Warehouse, lines: DataFrame, sources: Sequence[Source] = SOURCES
) -> dict[Source, DataFrame]:
    """Stage sources delivered as individual records, and quarantine the skipped lines."""
    validated = validate_lines(lines, sources)
    valid_dfs = {source: get_valid_line_rows(validated, source) for source in sources}
    staged, _ = run_concurrently(
        warehouse.spark,
        [
            partial(_write_staging_tables, warehouse, valid_dfs),
            partial(quarantine_lines, warehouse, validated, sources),
        ],
    )
    return staged


def stage_folders(warehouse: Warehouse, files_dir: str) -> dict[Source, DataFrame]:
    """Stage the three sources, each from a subfolder such as ``smb`` or a file such as ``smb.csv``.

    A rejected file aborts the load before any of the three tables is overwritten.
    """
    spark = warehouse.spark
    folder = escape_glob(files_dir)
    paths = {
        source: f"{folder}/{{{source.name},{source.name}.csv}}" for source in SOURCES
    }
    with use_default_settings(spark, SHUFFLED_HASH_JOIN_SETTINGS), Scratch(
        spark
    ) as scratch:
        reads = [
            partial(read_csv_folder, spark, paths[source], source, scratch)
            for source in SOURCES
        ]
        return _write_staging_tables(
            warehouse, dict(zip(SOURCES, run_concurrently(spark, reads)))
        )


def _write_staging_tables(
    warehouse: Warehouse, rows: Mapping[Source, DataFrame]
) -> dict[Source, DataFrame]:
    tables = {source: get_staging_table(warehouse, source) for source in rows}
    writes = [partial(tables[source].write, rows[source]) for source in rows]
    drafts = dict(zip(rows, run_concurrently(warehouse.spark, writes)))
    for source, draft in drafts.items():
        tables[source].publish(draft)
    return {source: draft.rows for source, draft in drafts.items()}


def stage_smb(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the register files into their staging table without trimming or casting values.

    Columns are mapped by each file's header. Lines that cannot be parsed are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    return stage_lines(warehouse, read_lines(spark, data_dir), [REGISTER])[REGISTER]


def stage_yearly_figures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the finance and headcount files into their staging tables and return their union."""
    warehouse = Warehouse(spark, warehouse_dir)
    staged = stage_lines(warehouse, read_lines(spark, data_dir), [FINANCE, HEADCOUNT])
    return union_by_name(
        df.select(
            "file_id", "line_no", lit(source.name).alias("source_name"), *source.columns
        )
        for source, df in staged.items()
    )


def rejected_file_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine each line that a load would skip, so that the supplier can correct the files.

    The reason is ``bad_header`` (for all lines of the file), ``bad_quoting`` or ``field_count``.
    """
    validated = validate_lines(read_lines(spark, data_dir), SOURCES)
    return quarantine_lines(Warehouse(spark, warehouse_dir), validated, SOURCES)
