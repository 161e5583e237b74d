"""Compact binary encoding of string keys for joins and shuffles.

Most keys are 36-character UUIDs, which shuffle compression cannot shrink. Packing is lossless for
any string. It preserves equality but not sort order.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

KEY_COLUMNS = ("id", "key", "film_work_id", "person_id", "genre_id")

_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def packed(key: str) -> str:
    """Return SQL that encodes a string as binary: 16 bytes if and only if it is a lowercase UUID."""
    return f"""CASE
        WHEN {key} RLIKE r'{_UUID_PATTERN}' THEN unhex(replace({key}, '-', ''))
        ELSE binary({key} || if(octet_length({key}) < 16, '', '.'))
    END"""


def unpacked(key: str) -> str:
    """Return SQL that decodes a `packed` key to its original string."""
    hex_groups = ", ".join(
        f"hex(substr({key}, {start}, {size}))" for start, size in _UUID_GROUPS
    )
    uuid_expr = f"concat_ws('-', {hex_groups})"
    # Avoid Spark's lower(), which takes seconds to load Unicode tables on every executor.
    for letter in "abcdef":
        uuid_expr = f"replace({uuid_expr}, '{letter.upper()}', '{letter}')"
    return f"""CASE
        WHEN length({key}) = 16 THEN {uuid_expr}
        ELSE string(substr({key}, 1, length({key}) - int(length({key}) > 16)))
    END"""


def _convert_columns(
    rows: DataFrame,
    names: Collection[str],
    source_dtype: str,
    convert: Callable[[str], str],
) -> DataFrame:
    return rows.selectExpr(
        *(
            (
                f"{convert(name)} AS {name}"
                if name in names and dtype == source_dtype
                else name
            )
            for name, dtype in rows.dtypes
        )
    )


def pack_keys(rows: DataFrame, names: Collection[str] = KEY_COLUMNS) -> DataFrame:
    """Pack the named columns as binary, skipping any that are missing or are not strings."""
    return _convert_columns(rows, names, "string", packed)


def unpack_keys(rows: DataFrame, names: Collection[str] = KEY_COLUMNS) -> DataFrame:
    """Decode columns packed by `pack_keys` back to strings."""
    return _convert_columns(rows, names, "binary", unpacked)
