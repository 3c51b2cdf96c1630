"""Helpers for building small test inputs and collecting results for comparison."""

import json
import uuid
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks import schemas
from tillworks.operators.joins import BROADCAST_LIMIT_SETTING

RAW_TABLES = {
    "bronze_ventas": schemas.SALES,
    "ventas_entrantes": schemas.SALES,
    "lotes": schemas.UPLOADS,
    "catalogo": schemas.CATALOG,
    "promociones": schemas.PROMOTIONS,
    "bronze_resenas": schemas.CUSTOMER_REVIEWS,
    "respuestas_modelo": schemas.MODEL_REPLIES,
}
NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create an isolated session with its own temporary views and configuration."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def make_line(**overrides) -> dict:
    """Build a valid one-euro sales line with optional column overrides."""
    return {
        "ticket_id": 1,
        "timestamp": "2024-03-04 10:00:00",
        "tienda_id": "TIENDA_01",
        "categoria": "Bebidas",
        "producto": "Vino",
        "precio_unitario": 1.0,
        "cantidad": 1,
        "lote_id": 1,
    } | overrides


def make_review(resena_id: int, **overrides) -> dict:
    """Build a synthetic customer review."""
    return {
        "resena_id": resena_id,
        "fecha_review": "2024-03-04 10:00:00",
        "producto": "Vino",
        "categoria": "Bebidas",
        "review_cliente": "Muy rico",
        "fuente": "Encuesta",
        "es_positivo": True,
    } | overrides


def make_response_body(content, **extra_fields) -> str:
    """Build a synthetic chat-completion response as a JSON string."""
    return json.dumps({"choices": [{"message": {"content": content}}], **extra_fields})


def make_model_call(llamada_id: int, **overrides) -> dict:
    """Build a log record for a successful model call."""
    return {
        "llamada_id": llamada_id,
        "respondido_en": datetime(2024, 3, 4, 10),
        "producto": "Vino",
        "categoria": "Bebidas",
        "motor": "nube",
        "estado_http": 200,
        "cuerpo": make_response_body("Muy rico"),
    } | overrides


def make_arrow_table(input_rows, schema=schemas.SALES) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in input_rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, input_rows, schema=schemas.SALES) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(input_rows, schema), schema)


def write_parquet(path, input_rows, schema=schemas.SALES) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(input_rows, schema), path)


def write_raw_tables(folder: Path, **tables) -> str:
    """Write the raw tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in RAW_TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def row_multiset(data, *columns: str) -> Counter:
    """Convert a DataFrame or a list of dicts or tuples to a multiset for unordered comparison."""
    if isinstance(data, DataFrame):
        return Counter(rows(data, *columns))
    return Counter(
        tuple(row.values()) if isinstance(row, dict) else row for row in data
    )


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Return the DataFrame with `column` set to raise an error when evaluated on the executors."""
    error_expr = when(spark_partition_id() >= 0, raise_error("injected failure"))
    return df.repartition(2).withColumn(column, error_expr.otherwise(col(column)))


def parquet_file_mtimes(folder) -> dict[str, int]:
    """Map each Parquet file under `folder` to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_spark_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Measure rows `read`, rows shuffled or written (`moved`), bytes `spilled` and peak stage `memory`."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, metrics = sc.statusTracker(), Counter()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Stage info may be missing because Spark evicts skipped stages from the status store first.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["moved"] += stage.shuffleWriteRecords() + stage.outputRecords()
        metrics["spilled"] += stage.diskBytesSpilled()
        metrics["memory"] = max(metrics["memory"], stage.peakExecutionMemory())
    return metrics
