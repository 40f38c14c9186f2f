"""Look up jobs and their SQL queries by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in topic order."""
    topics = [
        topic.name for topic in pkgutil.iter_modules([str(_SQL_DIR)]) if topic.ispkg
    ]
    modules = [import_module(f"{__package__}.{topic}.jobs") for topic in topics]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql(name: str) -> str | None:
    """Return a job's equivalent DuckDB SQL with ``${other}`` includes expanded, or None if it has no SQL file."""
    path = next(_SQL_DIR.glob(f"*/{name}.sql"), None)
    return path and _INCLUDE_PATTERN.sub(
        lambda match: load_sql(match[1]), path.read_text()
    )
