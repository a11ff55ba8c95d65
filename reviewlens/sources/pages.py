"""Stored rating-API responses: one row per request with a JSON ``body``.

Bodies are parsed once into Spark's VARIANT type, which keeps every JSON value
with its type. That lets the readers tell an absent key from an explicit JSON
null, an integer from a string or a decimal, and an object from any other
array element, without a Python parser and without one bad element nulling the
whole page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.tables import exploded

PAGE_COLUMNS = ("page_id", "item_id", "shop_id", "fetched_at")
# Epoch seconds of the years 1 to 9999, a day within either end for time zones.
_TIMES = (-62135510400, 253402214400)
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Stands before the digits of a number that is kept as text: a Unicode noncharacter.
_NUMBER = "\ufdd3"
# What lies between numbers (strings whole), then a JSON number that is no key.
_NUMBERS = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def alone(text: Column, last: str) -> Column:
    """A JSON array of the value that ``text`` is and the string in ``last``'s place, where ``%s`` stands for it.

    The string is a digest of the text, so no text can hold it: where the second and last element isn't
    that string, the text was not one JSON value and nothing else.
    """
    before, after = last.split("%s")
    return F.concat(F.lit("["), text, F.lit("," + before), F.xxhash64(text).cast("string"), F.lit(after + "]"))


def ratings_array(pages: DataFrame, numbers_as_written: bool = False) -> DataFrame:
    """Pages with ``ratings``: the data.ratings JSON array as array<variant>.

    Null when the page is not status 200, the body is not a JSON object, or
    data.ratings is missing, null or not an array. With ``numbers_as_written``, numbers
    are marked strings of their digits, which :func:`as_text` reads.
    """
    # Of a key that an object repeats, the last value counts.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.regexp_replace("body", _NUMBERS, f'$1"{_NUMBER}$2"') if numbers_as_written else F.col("body")
    parsed = pages.withColumn("_body", body).withColumn("_v", F.try_parse_json(alone(F.col("_body"), '"%s"')))
    is_alone = F.try_variant_get("_v", "$[1]", "string") == F.xxhash64("_body").cast("string")
    page = F.try_variant_get("_v", "$[0]", "variant")
    ok = (F.col("status") == 200) & is_alone & F.schema_of_variant(page).startswith("OBJECT")
    return parsed.withColumn("ratings", F.when(ok, F.try_variant_get("_v", "$[0].data.ratings", "array<variant>"))).drop("_v", "_body")


def review_elements(pages: DataFrame, keep=PAGE_COLUMNS, numbers_as_written: bool = False) -> DataFrame:
    """One row per element of every usable ratings array, with its position and
    whether it is a JSON object (``is_item``)."""
    arr = ratings_array(pages, numbers_as_written)
    return exploded(arr, keep, "ratings", "position", "item").withColumn(
        "is_item", F.schema_of_variant("item").startswith("OBJECT")
    )


def review_items(pages: DataFrame, keep=PAGE_COLUMNS, numbers_as_written: bool = False) -> DataFrame:
    """Only the JSON-object elements: one row per review item."""
    return review_elements(pages, keep, numbers_as_written).where("is_item").drop("is_item")


def json_field(item: Column, key: str) -> Column:
    """The item's value at ``key`` as a variant: SQL null when the key is absent,
    a variant null when the value is JSON null."""
    return F.variant_get(item, f"$.{key}", "variant")


def as_integer(v: Column) -> Column:
    """bigint when the variant holds a JSON integer, else null."""
    return F.when(F.schema_of_variant(v).isin(*_INT_TYPES), F.variant_get(v, "$", "bigint"))


def _written_integer(v: Column) -> Column:
    """The same for numbers kept as text."""
    return F.regexp_extract(as_string(v), f"^{_NUMBER}(-?[0-9]+)$", 1).try_cast("bigint")


def json_text(v: Column) -> Column:
    """JSON text of a value, with numbers kept as text written as they were."""
    return F.regexp_replace(F.to_json(v), f'"{_NUMBER}([^"]*)"', "$1")


def as_string(v: Column) -> Column:
    """The string when the variant holds a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """Message text of a present value: null for JSON null, the string for a JSON
    string, the JSON text of anything else ('5' for 5). Absent stays null."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.regexp_replace(F.variant_get(v, "$", "string"), f"^{_NUMBER}", ""))
        .otherwise(json_text(v))
    )


def format_epoch(seconds: Column, zone: str = "UTC") -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' wall-clock time in ``zone``,
    independent of the session time zone; 0, null and times outside the years 1
    to 9999 (such as milliseconds) give 'N/A'."""
    seconds = F.when(seconds.between(*_TIMES), seconds)
    utc_wall = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.when(seconds.isNull() | (seconds == 0), F.lit("N/A")).otherwise(
        F.date_format(local, "yyyy-MM-dd HH:mm:ss")
    )


def flatten_review_pages(pages: DataFrame) -> DataFrame:
    """Typed review rows: integers stay integers only when the JSON value is one."""
    items = review_items(pages).withColumns(
        {
            "_rs": json_field(F.col("item"), "rating_star"),
            "_c": json_field(F.col("item"), "comment"),
            "_o": json_field(F.col("item"), "orderid"),
            "_t": json_field(F.col("item"), "ctime"),
        }
    )
    return items.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "item_id",
        "shop_id",
        "fetched_at",
        as_integer(F.col("_rs")).alias("rating_star"),
        as_string(F.col("_c")).alias("comment"),
        as_integer(F.col("_o")).alias("orderid"),
        as_integer(F.col("_t")).alias("ctime"),
    )


def project_reviews(pages: DataFrame, zone: str = "UTC", extra: tuple[str, ...] = ()) -> DataFrame:
    """Message fields as strings: 'N/A' for an absent key, null for JSON null.

    Numbers are written as in the page. ``extra`` page columns (such as item_id) are carried along."""
    items = review_items(pages, numbers_as_written=True).withColumns(
        {
            "_rs": json_field(F.col("item"), "rating_star"),
            "_c": json_field(F.col("item"), "comment"),
            "_o": json_field(F.col("item"), "orderid"),
            "_t": json_field(F.col("item"), "ctime"),
        }
    )

    def na_or_text(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit("N/A")).otherwise(as_text(F.col(c)))

    return items.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        *extra,
        na_or_text("_rs").alias("rating"),
        na_or_text("_c").alias("comment"),
        na_or_text("_o").alias("orderid"),
        format_epoch(_written_integer(F.col("_t")), zone).alias("time"),
        # JSON values kept for encoding; dropped by callers that do not need them.
        F.col("_rs"),
        F.col("_c"),
        F.col("_o"),
    )


def format_review_time(pages: DataFrame, zone: str = "UTC") -> DataFrame:
    items = review_items(pages).withColumn("_t", json_field(F.col("item"), "ctime"))
    return items.select(
        "page_id", F.col("position").cast("int").alias("position"), format_epoch(as_integer(F.col("_t")), zone).alias("time")
    )


def _json_value(v: Column) -> Column:
    """JSON text of a message field: '"N/A"' when absent, 'null' for JSON null,
    the value's own JSON otherwise (numbers stay numbers)."""
    return F.when(v.isNull(), F.lit('"N/A"')).otherwise(F.coalesce(json_text(v), F.lit("null")))


def encode_reviews(pages: DataFrame, zone: str = "UTC") -> DataFrame:
    """JSON review messages ``{rating, comment, orderid, time}`` per review item."""
    proj = project_reviews(pages, zone)
    value = F.concat(
        F.lit('{"rating": '),
        _json_value(F.col("_rs")),
        F.lit(', "comment": '),
        _json_value(F.col("_c")),
        F.lit(', "orderid": '),
        _json_value(F.col("_o")),
        F.lit(', "time": '),
        # Formatted times hold only digits, '-', ':' and spaces, or 'N/A'.
        F.concat(F.lit('"'), F.col("time"), F.lit('"}')),
    )
    return proj.select("page_id", "position", value.alias("value"))
