"""Column expressions shared by every layer (keys, hashes, casts, dates, file names)."""

from strata.functions.keys import (
    UNKNOWN_KEY,
    cast_double,
    cast_int,
    complete_date,
    hash_diff,
    key_or_unknown,
    surrogate_key,
)
from strata.functions.names import (
    snapshot_date,
    snapshot_entity,
    snapshot_file_name,
    snapshot_name,
)

__all__ = [
    "UNKNOWN_KEY",
    "cast_double",
    "cast_int",
    "complete_date",
    "hash_diff",
    "key_or_unknown",
    "surrogate_key",
    "snapshot_date",
    "snapshot_entity",
    "snapshot_file_name",
    "snapshot_name",
]
