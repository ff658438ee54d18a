"""Turn message bytes and JSON values into field text.

A record's fields are read from a JSON object.  A JSON string is taken as
is; a JSON number is written in the shortest form that reads back as the
same double, with at least one decimal digit (2.50 -> "2.5", -9400 ->
"-9400.0"); a missing key or JSON null gives NULL.  Parsing goes through
Spark's VARIANT type, which keeps the difference between the string "5" and
the number 5 that a string-typed JSON schema would lose.

One strict rule holds for every job: the whole text is one JSON value, with
double quotes, without NaN and without a repeated key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """Message bytes -> text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def _closed(text: Column) -> Column:
    """The text and its hash as a JSON array.

    Spark's parser stops after the first value and ignores what follows it.
    In the array, the hash only comes second if the text is exactly one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _is_whole(closed: Column, text: Column) -> Column:
    return F.coalesce(F.try_variant_get(closed, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often later steps use them.

    They come from a generator, which the optimizer doesn't copy into the
    filters and projections that follow.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_object(df: DataFrame, text: Column) -> DataFrame:
    """Add `_is_json` and `_obj`, the text as map<string, variant> when it is a JSON object (else NULL); one parse per row."""
    parsed = computed_once(df, text.alias("_text"), _closed(text).alias("_closed"))
    whole = _is_whole(F.col("_closed"), F.col("_text"))
    obj = F.when(whole, F.try_variant_get(F.col("_closed"), "$[0]", "map<string,variant>"))
    return computed_once(parsed, whole.alias("_is_json"), obj.alias("_obj")).drop("_text", "_closed")


def value_text(v: Column) -> Column:
    """Field text of one JSON value held in a variant (see module docstring)."""
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    number = F.when(
        kind.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double").cast("string")
    ).otherwise(as_text)
    number = F.when(number.rlike(r"^-?[0-9]+$"), F.concat(number, F.lit(".0"))).otherwise(number)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(kind == "STRING", as_text)
        .when(is_number, number)
        .otherwise(F.to_json(v))
    )


def with_texts(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add the field text of each variant in `values` under its name.

    All go through one expression: with one for each, Spark generates a method
    that is too long for the JVM to compile, and every row is interpreted.
    """
    texts = computed_once(df, F.transform(F.array(*values.values()), value_text).alias("_texts"))
    return texts.select("*", *[F.col("_texts")[i].alias(name) for i, name in enumerate(values)]).drop("_texts")
