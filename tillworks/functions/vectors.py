"""Sparse vectors represented as arrays of (`axis`, `value`) structs sorted by axis."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, struct, to_json

from tillworks.functions.draws import uniform_fraction
from tillworks.schemas import schema


def random_projection(vector: Column, *seed_cols: Column) -> Column:
    """Project a vector onto a deterministic random direction seeded by `seed_cols`."""

    def add_term(acc: Column, entry: Column) -> Column:
        return acc + entry["value"] * (
            uniform_fraction(*seed_cols, entry["axis"]) - 0.5
        )

    return aggregate(vector, lit(0.0), add_term)


def to_ml_vector(vector: Column, size: int) -> Column:
    """Convert to an MLlib sparse vector via JSON, since Spark SQL has no constructor for one."""
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        vector["axis"].alias("indices"),
        vector["value"].alias("values"),
    )
    return from_json(to_json(struct(fields.alias("v"))), schema(v=VectorUDT()))["v"]
