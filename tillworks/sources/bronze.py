"""The Bronze layer: raw ticket lines, stored as received in immutable files.

::

    bronze/ventas/<delivery>~part-....parquet   current data; any other .parquet file is also read
    bronze/_landing/                            commit markers and staged writes
    bronze/_corrections/                        files superseded by `replace_batches`
"""

import re
import uuid
from collections.abc import Sequence
from contextlib import suppress
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract, substring_index

from tillworks.operators.batches import batch_ids
from tillworks.operators.joins import build_range_predicate
from tillworks.schemas import SALES, STRING, require_schema, schema
from tillworks.sources.storage import Manifest, Storage
from tillworks.sources.tables import ROWS_PER_FILE, create_empty_df

# Spark's scans skip names that start with a dot or an underscore.
_DELIVERY_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_FOLDER = "bronze/ventas"


def bronze_folder(root: str) -> str:
    """Return the directory that holds the ingested sales files."""
    return f"{root}/{_FOLDER}"


def scan_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all Bronze `.parquet` files. The result is empty if Bronze is missing."""
    finish_pending_correction(spark, root)
    return _scan(spark, _get_existing_bronze_paths(spark, root)).drop("file")


def list_input_files(bronze_df: DataFrame) -> list[str]:
    """Return the input files of a Bronze scan, relative to the Bronze directory."""
    return [
        unquote(path.rpartition(f"/{_FOLDER}/")[2]) for path in bronze_df.inputFiles()
    ]


def scan_files(spark: SparkSession, root: str, files: Sequence[str]) -> DataFrame:
    """Read the given Bronze files without listing the rest of the layer."""
    escaped_names = (_GLOB_CHARACTER.sub(r"\\\g<0>", name) for name in files)
    return _scan(
        spark, [f"{bronze_folder(root)}/{name}" for name in escaped_names]
    ).drop("file")


def extract_delivery_name(file_name: Column) -> Column:
    """Extract the delivery name from a file name, or null if another tool wrote the file."""
    return nullif(
        regexp_extract(file_name, f"^({_DELIVERY_NAME.pattern})~", 1), lit("")
    )


def scan_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the Parquet files that match a glob pattern, inferring the schema."""
    return spark.read.parquet(pattern)


def append_bronze(sales: DataFrame, root: str, delivery: str | None = None) -> bool:
    """Land a delivery of ticket lines; return False if one of that name has landed before.

    Naming the delivery makes the call safe to repeat after a failure. The lines are first written
    outside the scanned folder, then a receipt records them, then they are moved in. A repeat that
    finds the receipt only finishes the move.
    """
    sales = require_schema(sales, SALES)
    if delivery is None:
        delivery = uuid.uuid4().hex
    if not _DELIVERY_NAME.fullmatch(delivery):
        raise ValueError(
            f"a delivery name must match {_DELIVERY_NAME.pattern}: {delivery!r}"
        )

    storage = Storage(sales.sparkSession)
    landing_dir = _landing_folder(root)
    marker_path = f"{landing_dir}/{delivery}.json"
    is_new = not storage.exists(marker_path)
    if is_new:
        storage.create_json(
            marker_path, {"folder": _write_new_folder(sales, landing_dir)}
        )
    _move_to_bronze(storage, root, storage.read_json(marker_path)["folder"], delivery)
    return is_new


def replace_batches(deliveries: DataFrame, root: str) -> None:
    """Upsert the batches in `deliveries`, replacing any stored batch with the same `lote_id`.

    Only files that contain an affected batch are rewritten; Parquet statistics let the scan skip
    most others. Once the replacement files are staged, a manifest records the change and the files
    are swapped. If the swap is interrupted, the next job to read Bronze completes it first.
    """
    deliveries = require_schema(deliveries, SALES)
    spark = deliveries.sparkSession
    manifest = finish_pending_correction(spark, root)
    batch_ids_df = batch_ids(deliveries)

    candidates_df = _scan(spark, _get_existing_bronze_paths(spark, root)).filter(
        build_range_predicate(batch_ids_df, ["lote_id"])
    )
    files_df = (
        candidates_df.join(batch_ids_df, "lote_id", "left_semi")
        .select("file")
        .distinct()
    )
    # Safe to collect: these names are a subset of the file listing already held on the driver.
    affected_files = [unquote(name) for (name,) in files_df.collect()]
    retained_df = scan_files(spark, root, affected_files).join(
        batch_ids_df, "lote_id", "left_anti"
    )
    staging_dir = _write_new_folder(
        deliveries.unionByName(retained_df), _landing_folder(root)
    )
    manifest.publish_next({"folder": staging_dir, "superseded": affected_files})
    finish_pending_correction(spark, root)


def finish_pending_correction(spark: SparkSession, root: str) -> Manifest:
    """Complete any pending correction. Each correction bumps the returned manifest's version."""
    storage = Storage(spark)
    latest = Manifest.latest(storage, f"{root}/bronze/_corrections")
    if not latest.content:
        return latest
    source = bronze_folder(root)
    archive = f"{latest.table_path}/{latest.version}"
    storage.finish_moves(
        {f"{source}/{n}": f"{archive}/{n}" for n in latest.content["superseded"]}
    )
    _move_to_bronze(
        storage, root, latest.content["folder"], f"correction-{latest.version}"
    )
    # A concurrent job may have already completed the same correction.
    with suppress(FileExistsError):
        latest.publish_next({})
    return finish_pending_correction(spark, root)


def _landing_folder(root: str) -> str:
    return f"{root}/bronze/_landing"


def _get_existing_bronze_paths(spark: SparkSession, root: str) -> list[str]:
    path = bronze_folder(root)
    return [path] if Storage(spark).exists(path) else []


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the sales under `paths`, adding a `file` column with the URI relative to Bronze."""
    if not paths:
        return create_empty_df(spark, schema(SALES, file=STRING))
    df = spark.read.schema(SALES).parquet(
        *paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return df.withColumn(
        "file", substring_index("_metadata.file_path", f"/{_FOLDER}/", -1)
    )


def _write_new_folder(df: DataFrame, parent_dir: str) -> str:
    name = uuid.uuid4().hex
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{parent_dir}/{name}")
    return name


def _move_to_bronze(
    storage: Storage, root: str, staging_dir: str, delivery: str
) -> None:
    source = f"{_landing_folder(root)}/{staging_dir}"
    target = f"{bronze_folder(root)}/{delivery}~"
    storage.finish_moves(
        {f"{source}/{n}": f"{target}{n}" for n in storage.parquet_names(source)}
    )
