"""Review and result messages: decoding raw feed records, encoding results.

Feed records carry a UTF-8 JSON object ``{rating, comment, orderid, time}`` in
``value``. Decoding uses an explicit schema; a record whose value is null, not
valid JSON or not a JSON object is flagged ``corrupt`` and yields null fields,
so a bad record never stops a batch or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import keyword_flag, once
from reviewlens.operators.cleaning import CleaningProfile
from reviewlens.sources.pages import alone

# Message fields are read as strings: numbers keep their JSON text ('5').
_FIELDS = "rating:string,comment:string,orderid:string,time:string"
RESULT_MESSAGE_SCHEMA = "processed_comment string, sentiment int"


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_review(value: Column) -> Column:
    """The message's fields; null unless the value is one JSON object and nothing else."""
    text = value.cast("string")
    listed = F.from_json(alone(text, '{"rating":"%s"}'), f"array<struct<{_FIELDS}>>", _STRICT)
    is_alone = lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))["rating"] == F.xxhash64(text).cast("string"))
    return once(listed, lambda found: F.when(is_alone(found), F.get(found, F.lit(0))))


def _number_as_written(field: Column, text: Column, key: str) -> Column:
    """``field``, with the digits of the JSON text where the parser has rewritten a fraction (4.50 as 4.5)."""
    written = F.regexp_extract(text, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    is_fraction = field.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$")
    return F.when(is_fraction & (written.try_cast("double") == field.try_cast("double")), written).otherwise(field)


def decode_reviews(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Feed records -> keep columns + rating, comment, order_id, time, corrupt.

    Parsing happens once per record in its own projection; the corrupt flag and
    the nulling of fields read that parsed struct.
    """
    parsed = records.select(*keep, F.col("value").isNull().alias("_null_value"), _parse_review(F.col("value")).alias("_m"), F.col("value").cast("string").alias("_text"))
    corrupt = F.col("_null_value") | F.col("_m").isNull()
    flagged = parsed.select(*keep, "_m", "_text", corrupt.alias("corrupt"))

    def field(name: str, alias: str) -> Column:
        return F.when(F.col("corrupt"), F.lit(None).cast("string")).otherwise(_number_as_written(F.col(f"_m.{name}"), F.col("_text"), name)).alias(alias)

    return flagged.select(
        *keep,
        field("rating", "rating"),
        field("comment", "comment"),
        field("orderid", "order_id"),
        field("time", "time"),
        "corrupt",
    )


def item_key(key: Column) -> Column:
    """Record key (the polled product id) decoded as UTF-8 text."""
    return key.cast("string")


def score_reviews(decoded: DataFrame, serving: CleaningProfile, scorer=keyword_flag) -> DataFrame:
    """Add processed_comment (serving profile of comment) and sentiment, by
    default the keyword rule; ``scorer`` is any Column -> Column function of the
    processed text."""
    out = serving.apply(decoded, "comment", "processed_comment")
    return out.withColumn("sentiment", scorer(F.col("processed_comment")))


def encode_result_value(processed: Column, sentiment: Column) -> Column:
    """JSON result message ``{processed_comment, sentiment}``; nulls kept as null."""
    return F.to_json(
        F.struct(processed.alias("processed_comment"), sentiment.cast("int").alias("sentiment")),
        {"ignoreNullFields": "false"},
    )


def decode_result_value(value: Column) -> Column:
    return F.from_json(value.cast("string"), RESULT_MESSAGE_SCHEMA)


def decode_results(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    return messages.select(*keep, decode_result_value(F.col("value")).alias("r")).select(
        *keep, "r.processed_comment", "r.sentiment"
    )
