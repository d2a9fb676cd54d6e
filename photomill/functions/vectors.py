"""Column expressions for feature vectors represented as arrays, ML vectors or text.

``pyspark.ml`` is imported lazily, which saves a second of startup time in each Python worker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_size,
    exists,
    from_json,
    isnotnull,
    isnull,
    lit,
    sqrt,
    to_json,
    unwrap_udt,
    when,
)

from photomill.defaults import FEATURE_DIM

# Value of the VectorUDT "type" field for a dense vector.
_DENSE_VECTOR_TYPE = 1


def is_valid_vector(
    values: Column | str = "features", width: int = FEATURE_DIM
) -> Column:
    """Return true if an array has exactly `width` elements, all finite; otherwise false or null.

    Unlike ``forall``, these functions support codegen. ``array_contains`` never returns false for
    an array containing a null, and NaN sorts above infinity, so two scans rule out null, NaN and
    both infinities.
    """
    infinity = lit(float("inf")).cast("float")
    return (
        (array_size(values) == width)
        & ~array_contains(values, -infinity)
        & (array_max(values) < infinity)
    )


def vector_validation_error(
    values: Column | str = "features", width: int = FEATURE_DIM
) -> Column:
    """Return the first validation error for an array, or null if it is valid."""
    return (
        when(is_valid_vector(values, width), lit(None))
        .when(isnull(values), "null")
        .when(array_size(values) != width, "wrong_length")
        .when(exists(values, isnull), "null_element")
        .otherwise("not_finite")
    )


def to_vector(values: Column | str) -> Column:
    """Convert an array to a dense ML vector of doubles. Null input returns null."""
    from pyspark.ml.functions import array_to_vector

    return when(isnotnull(values), array_to_vector(values))


def to_doubles(vector: Column | str) -> Column:
    """Convert an ML vector to a dense array of doubles. Null input returns null."""
    from pyspark.ml.functions import vector_to_array

    vector_struct = unwrap_udt(vector)
    return when(
        vector_struct["type"] == _DENSE_VECTOR_TYPE, vector_struct["values"]
    ).when(isnotnull(vector), vector_to_array(vector))


def to_floats(vector: Column | str) -> Column:
    """Downcast an ML vector to an array of 32-bit floats."""
    return to_doubles(vector).cast("array<float>")


def to_text(values: Column) -> Column:
    """Serialize an array as ``[a,b,c]``, with enough digits to round-trip values as doubles."""
    return to_json(values.cast("array<double>"))


def from_text(text: Column | str) -> Column:
    """Parse the output of `to_text` into an array of doubles."""
    return from_json(text, "array<double>")


def euclidean_norm(values: Column | str = "features") -> Column:
    """Compute the L2 norm of an array, accumulating in double precision."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
