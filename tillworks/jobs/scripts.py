"""Execution of multi-statement SQL scripts against the data lake views."""

import re
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillworks.scratch import materialize
from tillworks.sources.layers import register_layer_views

_COMMENT = re.compile(r"--[^\n]*|/\*.*?\*/", re.DOTALL)
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT.pattern}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL)
_NAME_DIRECTIVE = re.compile(r"^\s*-- name: *(\S+)", re.MULTILINE)
_MATERIALIZE_DIRECTIVE = re.compile(r"^\s*-- materialize: *(\S+)", re.MULTILINE)


class StatementFailed(RuntimeError):
    """A SQL statement failed. The message identifies it; `__cause__` holds the original error."""


def standard_queries_script() -> str:
    """Return the SQL script with the nine standard audit and business queries."""
    return resources.files(__package__).joinpath("questions.sql").read_text("utf-8")


def run_script(
    spark: SparkSession, root: str, script: str
) -> Iterator[tuple[str, DataFrame]]:
    """Run semicolon-separated statements in order, yielding each query's name and result.

    A `-- name: top_stores` directive names a statement; the default is `statement_<number>`. Each
    result is materialized before the next statement starts, preserving row order.

    A `-- materialize: totals` directive materializes the named view right after the statement, so
    later statements reuse its rows instead of recomputing them.
    """
    register_layer_views(spark, root)
    statements = [
        text for text in _STATEMENT.findall(script) if _COMMENT.sub("", text).strip()
    ]
    for number, statement in enumerate(statements, 1):
        name_match = _NAME_DIRECTIVE.search(statement)
        name = name_match[1] if name_match else f"statement_{number}"
        try:
            result = spark.sql(statement)
            materialized_result = materialize(result) if result.columns else None
            for view in _MATERIALIZE_DIRECTIVE.findall(statement):
                materialize(spark.table(view)).createOrReplaceTempView(view)
        except Exception as error:
            raise StatementFailed(f"statement {number} ({name}) failed") from error
        if materialized_result is not None:
            yield name, materialized_result
