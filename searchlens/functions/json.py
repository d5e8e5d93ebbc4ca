"""JSON validity checks used by the validation jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, MapType, StringType, StructField, StructType

_END = "_end"


def parse_object(text: Column, schema: DataType) -> Column:
    """``text`` parsed with a struct or map schema; NULL unless it is one complete JSON object.

    The parser stops at the end of the first value and would ignore what follows. So the
    text is read as the first of two list elements, the second of which holds a hash of the
    text: that one is found only if the text neither ends early nor closes the list itself.
    Single quotes are not JSON.

    The optimizer copies the expression behind a column into every filter that it moves
    below it, and would parse the same text again there. It moves no filter past a column
    that depends on the partition, so the parsed column does.
    """
    is_struct = isinstance(schema, StructType)
    element = StructType([*schema.fields, StructField(_END, LongType())]) if is_struct else schema
    end = F.concat(F.lit(f',{{"{_END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    both = F.from_json(F.concat(F.lit("["), text, end), ArrayType(element), {"allowSingleQuotes": "false"})

    def first_if_whole(found: Column) -> Column:
        whole = (F.size(found) == 2) & (found[1][_END].cast("long") == F.xxhash64(text))
        return F.when(whole, found[0].dropFields(_END) if is_struct else found[0])

    return F.when(F.spark_partition_id() >= 0, F.transform(F.array(both), first_if_whole)[0])


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object, false otherwise and for NULL."""
    return parse_object(text, MapType(StringType(), StringType())).isNotNull()


def json_text(binary_or_text: Column) -> Column:
    """Record bytes as UTF-8 text."""
    return binary_or_text.cast("string")
