"""The person record: JSON decoding and encoding as Spark SQL expressions.

A person is ``{"name", "age", "birthDate", "timestamp"}``.  Decoding follows
the rules of the JSON codec the records were written with:

* a null value, or the JSON literal ``null``, is a null record;
* otherwise the value must be UTF-8 text of exactly one JSON object, else the
  record is malformed;
* ``age`` may be a number without a fraction or the text of an integer, in int
  range; a missing or null age is 0, anything else makes the record malformed;
* ``birthDate`` is an ISO-8601 instant or US text read in UTC; missing or
  null gives null, other text makes the record malformed;
* ``timestamp`` is kept as text; field names are case-sensitive and unknown
  fields are ignored.

One parse serves all rules: ``age`` keeps its JSON type, so that numbers and
text are told apart, and the other fields are read as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedstreams.functions import times

STATUS_OK = "ok"
STATUS_NULL = "null"
STATUS_MALFORMED = "malformed"

_FIELDS = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.VariantType()),
                        T.StructField("birthDate", T.StringType()),
                        T.StructField("timestamp", T.StringType())])

PERSON_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("birth_date", T.TimestampType()),
    T.StructField("event_time_text", T.StringType()),
])

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_object(text: Column, fields: T.StructType) -> Column:
    """The struct of the one JSON object that ``text`` consists of, else null.

    The parser stops after the first value, so the text is read as the only element
    of an array, where anything after the object is an error.
    """
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(fields), _STRICT)
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def with_person(df: DataFrame, value: str, out: str = "person") -> DataFrame:
    """Add ``<out>_status`` and the person fields ``<out>_<field>`` from a JSON value.

    The value may be binary or text.  The JSON is parsed once into a column
    and the conversions read that column, so each record is parsed once
    however many outputs use it.  ``status`` is 'null', 'ok' or 'malformed';
    the person fields are set only for ok records.
    """
    t, f = f"_{out}_text", f"_{out}_fields"
    staged = (df.withColumn(t, F.col(value).cast("string"))
              .withColumn(f, one_object(F.col(t), _FIELDS)))
    staged = _with_converted(staged, f, out)
    fields = F.col(f)
    text = F.col(t)
    status = (
        F.when(F.col(value).isNull(), F.lit(STATUS_NULL))
        .when(~F.is_valid_utf8(text), F.lit(STATUS_MALFORMED))
        .when(text.rlike(r"^\s*null\s*$"), F.lit(STATUS_NULL))
        .when(fields.isNull(), F.lit(STATUS_MALFORMED))
        .when(F.col(f"_{out}_ok"), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_MALFORMED)))
    staged = staged.withColumn(f"{out}_status", status)
    ok = F.col(f"{out}_status") == STATUS_OK
    return (staged
            .withColumn(f"{out}_name", F.when(ok, fields["name"]))
            .withColumn(f"{out}_age", F.when(ok, F.col(f"_{out}_age")))
            .withColumn(f"{out}_birth_date", F.when(ok, F.col(f"_{out}_birth")))
            .withColumn(f"{out}_event_time_text", F.when(ok, fields["timestamp"]))
            .drop(t, f, f"_{out}_age", f"_{out}_birth", f"_{out}_ok"))


def _with_converted(staged: DataFrame, fields_col: str, out: str) -> DataFrame:
    """Add the converted age and birth instant and whether both converted."""
    fields = F.col(fields_col)
    kind = F.coalesce(F.schema_of_variant(fields["age"]), F.lit("VOID"))
    text = F.try_variant_get(fields["age"], "$", "string")
    whole = F.when(kind == "DOUBLE", F.try_variant_get(fields["age"], "$", "double").try_cast(
        "decimal(38,9)").cast("string")).otherwise(text)
    age = (F.when(kind == "VOID", F.lit(0))
           .when((kind == "STRING") & text.rlike("^-?[0-9]+$"), text.try_cast("int"))
           .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)") & whole.rlike(r"^-?[0-9]+(\.0*)?$"),
                 F.substring_index(whole, ".", 1).try_cast("int")))
    birth_text = fields["birthDate"]
    birth = F.coalesce(times.parse_iso_instant(birth_text), times.parse_us_date(birth_text))
    staged = staged.withColumn(f"_{out}_age", age).withColumn(f"_{out}_birth", birth)
    return staged.withColumn(f"_{out}_ok", F.col(f"_{out}_age").isNotNull() & (
        birth_text.isNull() | F.col(f"_{out}_birth").isNotNull()))


def with_side(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``<out>`` (a person struct or null) and ``<out>_ok`` for one pair side.

    A missing or null side is a null person and is fine; a side that is not
    an object, or whose fields do not convert, is not.
    """
    f = f"_{out}_fields"
    staged = df.withColumn(f, one_object(F.col(text), _FIELDS))
    staged = _with_converted(staged, f, out)
    fields = F.col(f)
    present = F.col(text).isNotNull()
    ok = ~present | (fields.isNotNull() & F.col(f"_{out}_ok"))
    person = F.struct(fields["name"].alias("name"), F.col(f"_{out}_age").alias("age"),
                      F.col(f"_{out}_birth").alias("birth_date"),
                      fields["timestamp"].alias("event_time_text"))
    return (staged.withColumn(f"{out}_valid", ok)
            .withColumn(out, F.when(present & F.col(f"{out}_valid"), person))
            .drop(f, f"_{out}_age", f"_{out}_birth", f"_{out}_ok"))


def encode_person_json(name: Column, age: Column, birth_date: Column,
                       event_time_text: Column, session_zone: str) -> Column:
    """A person as JSON text: name, age, birthDate, timestamp, nulls left out.

    The birth instant is written as ISO-8601 UTC with milliseconds.
    """
    return F.to_json(F.struct(
        name.alias("name"),
        age.alias("age"),
        times.render_iso_millis(birth_date, session_zone).alias("birthDate"),
        event_time_text.alias("timestamp"),
    ), {"ignoreNullFields": "true"})
