"""Reports stored as a directory of CSV tables.

``_manifest.json`` records which tables are finished, in which run, and whether the report is complete.
Readers should use only the tables it lists: an unlisted directory is either incomplete or left over
from an earlier export.
"""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cohortstats.session import run_concurrently
from cohortstats.sources import files
from cohortstats.sources.csv import read_written_csv, write_csv

MANIFEST_FILE = "_manifest.json"


@dataclass
class Manifest:
    """The export state of a report. ``finished`` maps each completed table to the run number that wrote it."""

    source: str | None = None
    runs: int = 0
    complete: bool = False
    finished: dict[str, int] = field(default_factory=dict)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read the manifest of the report at ``path``, or return an empty, incomplete one if no export has started."""
    manifest_path = files.child(path, MANIFEST_FILE)
    return (
        Manifest(**files.read_json(spark, manifest_path))
        if files.exists(spark, manifest_path)
        else Manifest()
    )


def write_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    path: str,
    *,
    source: str | None = None,
    resume: bool = False,
    multi_file: Collection[str] = (),
    threads: int = 6,
) -> None:
    """Write each table to its own CSV directory, as a single file unless it is listed in ``multi_file``.

    With ``resume``, finished tables are skipped if they were written from the same ``source``,
    a string that identifies the input. Otherwise all tables are overwritten.
    """
    manifest = read_manifest(spark, path) if resume else Manifest()
    if manifest.source != source:
        manifest = Manifest(source)
    pending = [name for name in tables if name not in manifest.finished]
    if not pending:
        return
    manifest.runs += 1
    lock = Lock()

    def update_manifest(finished: Mapping[str, int]) -> None:
        with lock:
            manifest.finished.update(finished)
            manifest.complete = all(name in manifest.finished for name in tables)
            files.write_json(spark, files.child(path, MANIFEST_FILE), asdict(manifest))

    def write_table(name: str) -> None:
        write_csv(
            tables[name], files.child(path, name), single_file=name not in multi_file
        )
        update_manifest({name: manifest.runs})

    update_manifest({})
    run_concurrently(spark, [partial(write_table, name) for name in pending], threads)


def summarize_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a complete report and return each table's name, row count, header and the run that wrote it."""
    manifest = read_manifest(spark, path)
    if not manifest.complete:
        raise ValueError(f"the report at {path} is incomplete")

    def summarize_table(name: str) -> DataFrame:
        table = read_written_csv(spark, files.child(path, name))
        return table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(",".join(table.columns)).alias("header"),
            lit(manifest.finished[name]).alias("written_in_run"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [partial(summarize_table, name) for name in sorted(manifest.finished)],
        ),
    )
