"""Text renderings of records, as Java string concatenation would give them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyedstreams.functions import times


def or_null(c: Column) -> Column:
    """A value as text, with null rendered as 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def labelled_line(label: str, key: Column, value_text: Column) -> Column:
    """'[label]: key, value', the console printer's line form."""
    return F.concat(F.lit(f"[{label}]: "), or_null(key), F.lit(", "), or_null(value_text))


def person_text(name: Column, age: Column, birth_date: Column,
                event_time_text: Column, session_zone: str) -> Column:
    """"{ name='N', age='A', birthDate='D', timestamp='T'}"."""
    return F.concat(
        F.lit("{ name='"), or_null(name),
        F.lit("', age='"), or_null(age),
        F.lit("', birthDate='"), or_null(times.render_java_date(birth_date, session_zone)),
        F.lit("', timestamp='"), or_null(event_time_text),
        F.lit("'}"))
