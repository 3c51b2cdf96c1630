"""A star schema of ticket lines for reporting tools.

Surrogate keys are hashes of natural keys, so they are stable across loads. Fact rows derive their
foreign keys without a join or shuffle and are unaffected by store or product skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, xxhash64

from tillworks.functions.clock import parse_date
from tillworks.operators.joins import join_null_safe
from tillworks.schemas import DOUBLE, INT, LONG, SALES, STRING, require_schema, schema
from tillworks.scratch import materialize
from tillworks.sources.tables import Table

_DIMENSION_SCHEMA = schema(clave=LONG, miembro=STRING, carga=INT)
_MEASURES_SCHEMA = schema(
    ticket_id=LONG,
    categoria=STRING,
    precio_unitario=DOUBLE,
    cantidad=LONG,
    lote_id=LONG,
)

DIMENSIONS = {
    "tienda": Table("mart/dim_tienda", _DIMENSION_SCHEMA),
    "producto": Table("mart/dim_producto", schema(_DIMENSION_SCHEMA, categoria=STRING)),
    "fecha": Table("mart/dim_fecha", _DIMENSION_SCHEMA),
}
_FOREIGN_KEYS_SCHEMA = schema(
    **{f"clave_{dimension}": LONG for dimension in DIMENSIONS}
)
FACTS = Table(
    "mart/hechos_ventas",
    schema(_FOREIGN_KEYS_SCHEMA, _MEASURES_SCHEMA, carga=INT),
    "carga",
)


def load_mart(sales: DataFrame, catalog: DataFrame, root: str, load_id: int) -> bool:
    """Load sales facts and new dimension members; return False if `load_id` is already loaded.

    Each dimension has a null member for missing or unparseable values, and every catalog product
    is a member. Dimensions are published first, so a failed load leaves no orphaned facts.
    """
    sales = require_schema(sales, SALES)
    spark = sales.sparkSession
    facts = FACTS.open(spark, root)
    if not facts.read([load_id]).isEmpty():
        return False

    natural_keys = _dimension_natural_keys()
    sales_keys = sales.select(*(key.alias(name) for name, key in natural_keys.items()))
    unknown_members = spark.range(1).select(
        explode(lit(list(DIMENSIONS))), lit(None).cast("string")
    )
    members = materialize(
        sales_keys.unpivot([], list(DIMENSIONS), "dimension", "miembro")
        .union(catalog.select(lit("producto"), "producto"))
        .union(unknown_members)
        .distinct()
    )
    categories = catalog.select(col("producto").alias("miembro"), "categoria")
    for dimension, table in DIMENSIONS.items():
        dimension_members = members.filter(col("dimension") == dimension)
        if dimension == "producto":
            dimension_members = dimension_members.join(categories, "miembro", "left")
        _insert_dimension_members(dimension_members, table, root, load_id)

    foreign_keys = (
        xxhash64(key).alias(f"clave_{name}") for name, key in natural_keys.items()
    )
    facts.replace(
        sales.select(
            *foreign_keys, *_MEASURES_SCHEMA.names, lit(load_id).alias("carga")
        ),
        [load_id],
    )
    return True


def _dimension_natural_keys() -> dict[str, Column]:
    return {
        "tienda": col("tienda_id"),
        "producto": col("producto"),
        "fecha": parse_date("timestamp").cast("string"),
    }


def _insert_dimension_members(
    members: DataFrame, table: Table, root: str, load_id: int
) -> None:
    snapshot = table.open(members.sparkSession, root)
    new_members = join_null_safe(
        members, snapshot.read(), ["miembro"], "left_anti"
    ).withColumns({"clave": xxhash64("miembro"), "carga": lit(load_id)})

    def has_unique_keys(written: DataFrame) -> bool:
        return written.groupBy("clave").count().filter(col("count") > 1).isEmpty()

    all_members = snapshot.read().union(new_members.select(*table.schema.names))
    if snapshot.replace(all_members, accept=has_unique_keys) is snapshot:
        raise RuntimeError(
            f"two members of {table.location} have the same key; no fact was loaded"
        )
