"""Serialize rows to opaque JSON strings, for stateful functions that only store and return them.

Converting rows to Python and back is slow, and pandas would coerce nullable 64-bit IDs to floats.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.types import StructType

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def serialize_columns(*columns: Column | str) -> Column:
    """Serialize columns to a non-null JSON string. The encoding is deterministic, so it can be used as a key."""
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def deserialize_columns(json_col: Column | str, schema: StructType) -> Column:
    """Parse the output of ``serialize_columns`` into a struct. Returns null for null input."""
    return from_json(json_col, schema, {**_LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"})
