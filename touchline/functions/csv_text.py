"""CSV parsing expressions that support commas, line breaks and doubled quotes inside quoted fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_INTEGER = r"\A-?[0-9]+(?:\.0)?\z"
_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"


def records(body: Column) -> Column:
    """Split CSV text into records, including the header and dropping any byte-order mark and blank lines."""
    text = regexp_replace(body, rf"\A{BYTE_ORDER_MARK}", "")
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Empty fields become null."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Strictly cast a string to ``data_type``, returning null for invalid values.

    Integers may end in ``.0``, since DataFrame libraries export integer columns with missing values that way.
    """
    if isinstance(data_type, BooleanType):
        return when(text.isin("True", "False"), text == "True")
    # Validate the numeric format first, because each failed cast throws an expensive exception inside Spark.
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast(data_type)
        )
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_DECIMAL), text.try_cast(data_type))
    return text.try_cast(data_type)
