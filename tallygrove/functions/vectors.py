"""Convert between arrays and MLlib vectors inside the JVM, without densifying sparse vectors."""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    unwrap_udt,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

# Type tag for a sparse vector in VectorUDT's underlying struct.
_SPARSE_TYPE = 0


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector with ``values`` at ``indices``, which must be in ascending order.

    Spark cannot cast a struct to a vector, so this round-trips through JSON.
    """
    vector_struct = struct(
        lit(_SPARSE_TYPE).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.cast("array<double>").alias("values"),
    )
    parsed = from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    return parsed["vector"]


def indicator_vector(size: Column, indices: Column) -> Column:
    """Build a sparse vector with 1 at ``indices``, which must be in ascending order."""
    return sparse_vector(size, indices, array_repeat(lit(1), F.size(indices)))


def vector_size(vector: Column) -> Column:
    vector_struct = unwrap_udt(vector)
    return coalesce(vector_struct["size"], array_size(vector_struct["values"]))


def nonzero_entries(vector: Column) -> Column:
    """Return the non-zero entries of a sparse or dense vector as an array of ``(index, value)``, ordered by index."""
    vector_struct = unwrap_udt(vector)
    indices = coalesce(
        vector_struct["indices"], transform(vector_struct["values"], lambda _, i: i)
    )
    entries = zip_with(
        indices,
        vector_struct["values"],
        lambda i, value: struct(i.alias("index"), value.alias("value")),
    )
    return F.filter(entries, lambda entry: entry["value"] != 0)


def with_feature_names(vector: Column, alias: str, names: Sequence[str]) -> Column:
    """Alias a vector column and attach its feature names as MLlib attribute metadata."""
    attrs = (
        {
            "attrs": {
                "numeric": [{"idx": i, "name": name} for i, name in enumerate(names)]
            }
        }
        if names
        else {}
    )
    return vector.alias(alias, metadata={"ml_attr": attrs | {"num_attrs": len(names)}})


def get_feature_names(field: StructField, size: int | None = None) -> list[str]:
    """Return a vector column's feature names, using the index for unnamed ones. ``size`` defaults to the metadata's."""
    ml_attr = field.metadata.get("ml_attr", {})
    if size is None and (size := ml_attr.get("num_attrs")) is None:
        raise ValueError(
            f"the width of {field.name} is unknown: state it with a VectorSizeHint"
        )
    names = {
        attr["idx"]: attr.get("name")
        for attrs in ml_attr.get("attrs", {}).values()
        for attr in attrs
    }
    return [names.get(i) or f"{field.name}[{i}]" for i in range(size)]
