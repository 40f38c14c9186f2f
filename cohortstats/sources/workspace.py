"""Intermediate results stored in the cluster's shared directory, so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortstats.sources.files import child, resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

P = ParamSpec("P")
Result = TypeVar("Result", DataFrame, None)

# Scratch directories created within the innermost ``releasing`` function.
_tracked_dirs: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "made", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    If neither is set, a temporary directory is used, but only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="cohortstats-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return child(get_shared_dir(spark), f"{prefix}-{uuid4().hex}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, cleaned up when the enclosing ``releasing`` function exits."""
    return _register_for_cleanup(spark, new_output_path(spark, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory. Intended for summaries that are read repeatedly."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    for directory in _get_input_paths(checkpointed_df):
        _register_for_cleanup(df.sparkSession, directory)
    return checkpointed_df


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing data, and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame. Like ``checkpoint``, but uses Parquet for compression and column pruning."""
    return store(df, new_scratch_path(df.sparkSession, "stage"))


def releasing(function: Callable[P, Result]) -> Callable[P, Result]:
    """Decorate a function so that the checkpoints and scratch directories it creates are deleted on exit.

    The function must return a DataFrame or None. Directories that the result still depends on are kept
    and registered with the enclosing ``releasing`` function, if any.
    """

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Result:
        created_dirs, result = [], None
        token = _tracked_dirs.set(created_dirs)
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _tracked_dirs.reset(token)
            input_paths = (
                _get_input_paths(result) if created_dirs and result is not None else []
            )
            for spark, directory in created_dirs:
                file_system, hadoop_path = resolve_hadoop_path(spark, directory)
                if any(
                    hadoop_path.getName() in path.split("/") for path in input_paths
                ):
                    _register_for_cleanup(spark, directory)
                else:
                    file_system.delete(hadoop_path, True)

    return wrapper


def _register_for_cleanup(spark: SparkSession, directory: str) -> str:
    if (created_dirs := _tracked_dirs.get()) is not None:
        created_dirs.append((spark, directory))
    return directory


def _get_input_paths(df: DataFrame) -> list[str]:
    """Return the paths of the tables and checkpoints that a DataFrame reads, including in subqueries."""

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def has_class(node, class_name: str) -> bool:
        return node.getClass().getSimpleName() == class_name

    plan = df._jdf.queryExecution().analyzed()
    paths = []
    for leaf in (
        leaf
        for subplan in [plan, *seq_to_list(plan.subqueriesAll())]
        for leaf in seq_to_list(subplan.collectLeaves())
    ):
        if has_class(leaf, "LogicalRDD"):
            paths += seq_to_list(leaf.rdd().getCheckpointFile().toList())
        elif has_class(leaf, "LogicalRelation") and has_class(
            leaf.relation(), "HadoopFsRelation"
        ):
            paths += [
                root.toString()
                for root in seq_to_list(leaf.relation().location().rootPaths())
            ]
    return paths
