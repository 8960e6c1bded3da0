"""Text columns to declared types, without guessing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from carelake.sources.feeds import as_struct

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# The form that text of a type must have; a cast alone would also take padded or shortened values.
FORMS = {
    "tinyint": WHOLE_NUMBER, "smallint": WHOLE_NUMBER, "int": WHOLE_NUMBER, "bigint": WHOLE_NUMBER,
    "date": DATE, "timestamp": TIMESTAMP, "timestamp_ntz": TIMESTAMP,
}
MISFITS = "misfits"


def conform(df: DataFrame, schema: StructType | str, parsers: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """The columns of ``schema``, converted from text, and ``misfits``: the names of those whose text is no value of their type.

    Such a value becomes NULL, whether an impossible date, a fraction for a
    whole number or a number out of range; nothing is rounded and the job
    never fails.  Text columns stay as they are.  ``parsers`` converts single
    columns in another way, such as money.
    """
    parsers = parsers or {}
    values = {}
    for field in as_struct(schema):
        text = F.col(field.name)
        if field.name in parsers:
            values[field.name] = parsers[field.name](text)
        elif field.dataType == StringType():
            values[field.name] = text
        else:
            form = FORMS.get(field.dataType.simpleString())
            fitting = text if form is None else F.when(text.rlike(form), text)
            values[field.name] = fitting.try_cast(field.dataType)
    lost = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)) for name, value in values.items()]
    return df.select(*[value.alias(name) for name, value in values.items()], F.array_compact(F.array(*lost)).alias(MISFITS))
