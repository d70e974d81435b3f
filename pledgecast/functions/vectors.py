"""Column expressions for reading MLlib vectors without converting them to dense."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_sparse_indices(vector: Column) -> Column:
    """Return the indices of a sparse vector, or null for a dense vector."""
    return F.unwrap_udt(vector)["indices"]


def get_entries_at(vector: Column, indices: Column) -> Column:
    """Return the vector's entries at ``indices`` as (``position``, ``value``) structs.

    ``indices`` must cover every nonzero entry. Implicit zeros in a sparse vector become null.
    """
    sparse_indices = get_sparse_indices(vector)
    values = F.unwrap_udt(vector)["values"]
    dense_entries = _zip_entries(
        indices, F.transform(indices, lambda index: values[index])
    )
    sparse_entries = _zip_entries(F.array_union(sparse_indices, indices), values)
    return F.when(sparse_indices.isNull(), dense_entries).otherwise(sparse_entries)


def _zip_entries(indices: Column, values: Column) -> Column:
    return F.arrays_zip(indices.alias("position"), values.alias("value"))
