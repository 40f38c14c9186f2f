"""Export a study's dashboard, and run the study end to end from its CSV files."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cohortstats.functions.columns import column
from cohortstats.functions.parsing import parse_whole_number
from cohortstats.operators.cleaning import means_array
from cohortstats.operators.profiling import profile, top_values
from cohortstats.operators.records import row_hash
from cohortstats.operators.reshape import create_literal_df
from cohortstats.operators.stratification import stratify
from cohortstats.plans.dashboard.tables import RECORDS_TABLE, Dashboard
from cohortstats.session import run_concurrently
from cohortstats.sources.csv import InferredTable, read_csv, write_csv
from cohortstats.sources.files import child
from cohortstats.sources.report_folder import write_report
from cohortstats.sources.workspace import stage
from cohortstats.study import Study

_MEANS_SCHEMA = (
    "variable string, observed_count bigint, missing_count bigint, fill_value double"
)


@dataclass(frozen=True)
class Report:
    """A study's ``cleaned`` records, its ``fill_means``, and its thirteen ``tables`` keyed by name.

    ``source`` is a fingerprint of the full input and the study configuration. ``profile`` holds the
    tables from ``profile_csv`` if the report was built from files.
    """

    cleaned: DataFrame
    fill_means: DataFrame
    tables: Mapping[str, DataFrame]
    source: str
    profile: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, raw_df: DataFrame, study: Study) -> "Report":
        """Fit the fill values on raw records and create a report. Its tables are built lazily, in two more scans."""
        # A sum is independent of row order and, unlike XOR, does not cancel out duplicate rows.
        checksum_expr = F.sum(col("_hash").cast("decimal(38, 0)"))
        observed_df = study.observe(raw_df.withColumn("_hash", row_hash(raw_df)))
        means, checksum = observed_df.agg(
            means_array(study.cleaning), checksum_expr
        ).first()
        cleaned_df = study.clean(
            raw_df, {mean.variable: mean.fill_value for mean in means}
        )
        return cls(
            cleaned_df,
            create_literal_df(raw_df.sparkSession, means, _MEANS_SCHEMA),
            Dashboard(stratify(cleaned_df, study.risk), study, shared=True),
            hashlib.sha256(repr((checksum, raw_df.dtypes, study)).encode()).hexdigest(),
        )

    def export(
        self, path: str, resume: bool = False, threads: int | None = None
    ) -> "Report":
        """Write each table under ``path`` as a CSV directory with headers. ``threads`` defaults to one per table.

        Existing output is overwritten. With ``resume``, tables completed by an interrupted export are
        kept, unless the input data or the study configuration has changed since.
        """
        write_report(
            self.cleaned.sparkSession,
            self.tables,
            path,
            source=self.source,
            resume=resume,
            multi_file=[RECORDS_TABLE],
            threads=threads or len(self.tables),
        )
        return self


def _load_and_stage_csv(
    spark: SparkSession, source_path: str, multi_line: bool
) -> InferredTable:
    """Parse the CSV files once and stage them as Parquet, so later steps read only the columns they need."""
    return InferredTable.of(stage(read_csv(spark, source_path, multi_line=multi_line)))


def _build_profile_tables(
    table: InferredTable, categorical_cols: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        "schema": table.columns.withColumn(
            "column_count", lit(len(table.text.columns))
        ),
        "columns": profile(table.typed()),
        "top_values": top_values(table.text, categorical_cols),
    }


def profile_csv(
    spark: SparkSession,
    source_path: str,
    categorical_cols: Sequence[str],
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Profile CSV files with headers at a path or URI, without cleaning or exporting them.

    Returns three tables: ``schema`` with the row and column counts, ``columns`` with the column profiles,
    and ``top_values`` for the ``categorical_cols`` present in the files.
    """
    return _build_profile_tables(
        _load_and_stage_csv(spark, source_path, multi_line), categorical_cols
    )


def run_study(
    spark: SparkSession,
    source_path: str,
    output: str,
    study: Study,
    multi_line: bool = False,
) -> Report:
    """Load CSV files with headers from ``source_path``, then profile, clean, analyse and export them.

    The dashboard is written to ``output``, with the ``profile_csv`` tables and ``fill_means`` in its ``profile``
    subdirectory. Key, categorical and free-text columns remain strings, so sites '007' and '7' stay distinct.
    """
    table = _load_and_stage_csv(spark, source_path, multi_line)
    profile_tables = _build_profile_tables(table, study.categories)
    records_df = table.typed(
        keep_text=[
            study.key,
            *study.free_text,
            *study.categories,
            *study.cleaning.categories,
        ]
    )
    if study.key in records_df.columns:
        records_df = records_df.withColumn(
            study.key, parse_whole_number(column(study.key))
        )

    def write_profile_table(name: str, df: DataFrame) -> None:
        write_csv(df, child(output, "profile", name), single_file=True)

    write_tasks = [
        partial(write_profile_table, *entry) for entry in profile_tables.items()
    ]
    report, *_ = run_concurrently(
        spark, [lambda: Report.of(records_df, study).export(output), *write_tasks]
    )
    write_profile_table("fill_means", report.fill_means)
    return replace(report, profile=profile_tables)
