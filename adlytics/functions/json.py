"""Rendering structs as JSON text without losing precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 in UTC with microseconds; the default JSON format stops at millis.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_json_text(col: Column, keep_nulls: bool = False) -> Column:
    """JSON object text of a struct, timestamps at full precision.

    With keep_nulls every field is written, NULL ones as JSON null, so the
    document lists the complete schema.
    """
    options = {"timestampFormat": ISO_MICROS}
    if keep_nulls:
        options["ignoreNullFields"] = "false"
    return F.to_json(col, options)
