"""Strict conversions of JSON text values to typed columns.

Each helper returns a pair (value, failed): `value` is the converted column,
NULL when the input is NULL or does not convert, and `failed` is true only
when a non-NULL input does not convert. Callers use `failed` to set a row
aside instead of letting a bad value turn silently into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlytics import schemas

# ISO-8601 date and time with 'T' or a space, optional seconds and fraction,
# and an optional offset Z, +HH, +HHMM or +HH:MM.
ISO_TIMESTAMP = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?)?$"
)
# An integer written as digits with an optional sign.
INTEGER_TEXT = r"^[+-]?\d+$"


def _failed(text: Column, value: Column) -> Column:
    return text.isNotNull() & value.isNull()


def iso_timestamp(text: Column) -> tuple[Column, Column]:
    """ISO-8601 text to a UTC timestamp; no offset means UTC (the session
    time zone)."""
    value = F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp"))
    return value, _failed(text, value)


def integer(text: Column) -> tuple[Column, Column]:
    """Integer text to int; '1.5', 'abc' and values beyond 32 bits fail."""
    value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
    return value, _failed(text, value)


def price(text: Column) -> tuple[Column, Column]:
    """A number or numeric text to decimal(38,9), rounded at nine decimals."""
    value = text.try_cast(schemas.PRICE)
    return value, _failed(text, value)
