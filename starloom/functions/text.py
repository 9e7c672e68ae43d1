"""String expressions for names, codes and byte sizes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    split_part,
    translate,
    when,
)

SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")


def split_name(name: Column | str) -> dict[str, Column]:
    """Split a name on spaces and return the first two parts. Missing parts are empty strings."""
    return {
        "first_name": split_part(name, lit(" "), lit(1)),
        "last_name": split_part(name, lit(" "), lit(2)),
    }


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def ascii_upper(value: Column) -> Column:
    """Uppercase ASCII letters only, so Unicode case mapping cannot produce a valid code."""
    return translate(value, ascii_lowercase, ascii_uppercase)


def ascii_lower(value: Column) -> Column:
    return translate(value, ascii_uppercase, ascii_lowercase)


def size_text(size_bytes: Column) -> Column:
    """Format a byte count as a human-readable size, such as "512 bytes" or "1.5 MB"."""
    result = format_string(f"%d {SIZE_UNITS[0]}", size_bytes)
    for power, unit in enumerate(SIZE_UNITS[1:], start=1):
        formatted = format_string(f"%.1f {unit}", size_bytes / 1024**power)
        result = when(size_bytes >= 1024**power, formatted).otherwise(result)
    return result
