"""Table schemas and keys. Column names are in Spanish to match the POS source data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
LOCAL_TIME = TimestampNTZType()

GOLD_KEY = ("tienda_id", "categoria")
PRODUCT_KEY = ("producto", "categoria")
# POS terminals reuse receipt numbers, so the key must also include the store and timestamp.
TICKET_KEY = ("tienda_id", "ticket_id", "timestamp")


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns` as nullable fields."""
    fields = [field for base in bases for field in base]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SALES = schema(
    ticket_id=LONG,
    timestamp=STRING,
    tienda_id=STRING,
    categoria=STRING,
    producto=STRING,
    precio_unitario=DOUBLE,
    cantidad=LONG,
    lote_id=LONG,
)
GOLD = schema(
    tienda_id=STRING, categoria=STRING, ingresos_totales=DOUBLE, total_tickets=LONG
)
CATALOG = schema(producto=STRING, categoria=STRING)
PROMOTIONS = schema(
    promocion_id=LONG, producto=STRING, desde=DATE, hasta=DATE, descuento=INT
)
UPLOADS = schema(lote_id=LONG, clave=STRING, recibido_en=LOCAL_TIME)
REVIEWS = schema(
    fecha_review=STRING,
    producto=STRING,
    categoria=STRING,
    review_cliente=STRING,
    fuente=STRING,
)
CUSTOMER_REVIEWS = schema(schema(resena_id=LONG), REVIEWS, es_positivo=BOOLEAN)
MODEL_REPLIES = schema(
    llamada_id=LONG,
    respondido_en=LOCAL_TIME,
    producto=STRING,
    categoria=STRING,
    motor=STRING,
    estado_http=INT,
    cuerpo=STRING,
)


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's column names or types do not match the target schema."""


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Return `df` in the expected column order, or raise if names or types differ.

    Parquet silently reads a missing column as null, so the schema must be validated on write.
    """
    if _names_and_types(df.schema) != _names_and_types(expected):
        raise SchemaMismatch(
            f"expected {expected.simpleString()} but got {df.schema.simpleString()}"
        )
    return df.select(*expected.names)


def _names_and_types(struct: StructType) -> list[tuple[str, str]]:
    return sorted((field.name, field.dataType.simpleString()) for field in struct)
