"""Validate, classify and flatten raw ticker-feed messages.

Every landed message gets one verdict:

``rejected``  (``malformed_json``) the text is not a standard JSON object;
``ignored``   the channel is absent or not ``ticker``;
``rejected``  a ticker fails a check, the first failure deciding the code;
``accepted``  otherwise, even with no tickers.

Tickers are checked in document order (events, then tickers; null or absent
lists are empty), each in this order:

``missing_field``  message timestamp, event type, or one of the ticker's eight
                   keys absent or null;
``bad_timestamp``  message time not ISO-8601 extended date and time;
``bad_type``       event type not exactly ``snapshot`` or ``update``;
``bad_number``     a value neither a JSON number nor decimal text, or not finite;
``non_positive``   a price, volume, 24-hour bound, ask or bid ``<= 0``.

One failing ticker rejects the whole message. The checks run on the ticker
array inside each row (higher-order functions) before anything is exploded, so
the verdict needs no shuffle and the same code runs on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import json as J
from tickwise.functions.values import decimal_text_to_double, iso_to_millis
from tickwise.schemas import FEED_NUMBER_KEYS

TICKER_CHANNEL = "ticker"
EVENT_TYPES = ["snapshot", "update"]
# Values that must be strictly positive; the percent change may be anything.
POSITIVE_KEYS = ["price", "volume_24_h", "low_24_h", "high_24_h", "best_ask", "best_bid"]

# Readable text for each error code of a dead letter.
ERROR_TEXT = {
    "malformed_json": "message is not a JSON object",
    "missing_field": "a required field is absent or null",
    "bad_timestamp": "message timestamp is not ISO-8601 date and time",
    "bad_type": "event type is not snapshot or update",
    "bad_number": "a ticker value is not a finite decimal number",
    "non_positive": "a ticker price, volume, range bound, ask or bid is not positive",
}

TICK_OUTPUT = ["msg_id", "position", "timestamp", "type", "product_id", "price",
               "volume_24h", "low_24h", "high_24h", "price_per_chg_24h", "best_ask",
               "best_bid"]


def _ticker_texts(doc: Column) -> Column:
    """Array of every ticker of the message as a struct of texts, in order."""
    events = F.coalesce(F.try_variant_get(doc, "$.events", "array<variant>"),
                        F.array().cast("array<variant>"))

    def per_event(event: Column) -> Column:
        tickers = F.coalesce(F.try_variant_get(event, "$.tickers", "array<variant>"),
                             F.array().cast("array<variant>"))
        event_type = F.try_variant_get(event, "$.type", "string")
        return F.transform(tickers, lambda t: F.struct(
            event_type.alias("type"),
            F.try_variant_get(t, "$.product_id", "string").alias("product_id"),
            *[F.try_variant_get(t, f"$.{k}", "string").alias(k) for k in FEED_NUMBER_KEYS],
        ))

    return F.flatten(F.transform(events, per_event))


def _check(ticker: Column, ts_text: Column, ts_ms: Column) -> Column:
    """The ticker with its parsed numbers and its error code (null when valid)."""
    numbers = {k: decimal_text_to_double(ticker[k]) for k in FEED_NUMBER_KEYS}
    missing = ts_text.isNull() | ticker["type"].isNull() | ticker["product_id"].isNull()
    for k in FEED_NUMBER_KEYS:
        missing = missing | ticker[k].isNull()
    bad_number = F.lit(False)
    for k in FEED_NUMBER_KEYS:
        bad_number = bad_number | numbers[k].isNull()
    non_positive = F.lit(False)
    for k in POSITIVE_KEYS:
        non_positive = non_positive | (numbers[k] <= 0)
    code = (F.when(missing, F.lit("missing_field"))
            .when(ts_ms.isNull(), F.lit("bad_timestamp"))
            .when(~ticker["type"].isin(EVENT_TYPES), F.lit("bad_type"))
            .when(bad_number, F.lit("bad_number"))
            .when(non_positive, F.lit("non_positive")))
    return F.struct(
        ticker["type"].alias("type"), ticker["product_id"].alias("product_id"),
        *[numbers[k].alias(name) for k, name in FEED_NUMBER_KEYS.items()],
        code.alias("code"),
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add the verdict of each message.

    Adds ``outcome``, ``error_code``, ``failed_product`` (product of the first
    failing ticker), ``ts_text``, ``timestamp`` (epoch ms), ``tickers`` (count)
    and ``checked`` (array of parsed tickers with their codes; empty unless the
    message is a parsed ticker-channel message).
    """
    step = messages.select("*", J.parse_strict(F.col("raw")).alias("_doc"))
    step = step.select(
        "*",
        (F.col("_doc").isNotNull() & J.is_object_text(F.col("raw"))).alias("_object"),
        F.try_variant_get("_doc", "$.channel", "string").alias("_channel"),
        F.try_variant_get("_doc", "$.timestamp", "string").alias("ts_text"),
        _ticker_texts(F.col("_doc")).alias("_texts"),
    )
    is_ticker = F.col("_object") & (F.col("_channel") == F.lit(TICKER_CHANNEL))
    step = step.select(
        "*", F.coalesce(is_ticker, F.lit(False)).alias("_ticker_msg"),
        iso_to_millis(F.col("ts_text")).alias("timestamp"))
    texts = F.when(F.col("_ticker_msg"), F.col("_texts")).otherwise(
        F.array().cast(step.schema["_texts"].dataType))
    checked = F.transform(texts, lambda t: _check(t, F.col("ts_text"), F.col("timestamp")))
    # The checked array leaves through a generator so that later filters on the
    # verdict are not pushed below it, where they would redo the parsing.
    step = step.select(*[c for c in step.columns if c not in ("_texts", "_doc")],
                       F.inline(F.array(F.struct(checked.alias("checked")))))
    step = step.select(
        "*", F.get(F.filter("checked", lambda t: t["code"].isNotNull()), 0).alias("_failure"))
    failure = F.col("_failure")
    outcome = (F.when(~F.col("_object"), F.lit("rejected"))
               .when(~F.col("_ticker_msg"), F.lit("ignored"))
               .when(failure.isNotNull(), F.lit("rejected"))
               .otherwise(F.lit("accepted")))
    error_code = (F.when(~F.col("_object"), F.lit("malformed_json"))
                  .when(F.col("_ticker_msg"), failure["code"]))
    return step.select(
        *messages.columns, "ts_text", "timestamp", "checked",
        outcome.alias("outcome"), error_code.alias("error_code"),
        failure["product_id"].alias("failed_product"),
        F.size("checked").cast("int").alias("tickers"),
    )


def explode_tickers(classified: DataFrame) -> DataFrame:
    """One row per checked ticker with its position in the message.

    The message text is left behind: a snapshot message of hundreds of
    tickers would otherwise be copied onto each of its rows.
    """
    keep = [c for c in classified.columns if c not in ("checked", "raw")]
    return classified.select(
        *keep, F.posexplode("checked").alias("position", "_t")
    ).select(*keep, F.col("position").cast("int"), "_t.*")


def accepted_tickers(classified: DataFrame) -> DataFrame:
    """Tickers of accepted messages as ticks (before the subscription filter)."""
    return explode_tickers(classified.where(F.col("outcome") == "accepted"))


def flatten_tickers(classified: DataFrame) -> DataFrame:
    """Every ticker of parsed ticker-channel messages, whatever their verdict,
    with values cast (null where not a valid finite number)."""
    return explode_tickers(classified).select(
        "msg_id", "position", "ts_text", "type", "product_id",
        *FEED_NUMBER_KEYS.values())


def dead_letters(classified: DataFrame) -> DataFrame:
    """One record per rejected message: original text, code, readable error and
    the processing time as ISO-8601 UTC text."""
    text = F.lit(None).cast("string")
    for code, message in ERROR_TEXT.items():
        text = F.when(F.col("error_code") == code, F.lit(message)).otherwise(text)
    detail = F.when(F.col("failed_product").isNotNull(),
                    F.concat(text, F.lit(" (product "), F.col("failed_product"), F.lit(")"))
                    ).otherwise(text)
    return classified.where(F.col("outcome") == "rejected").select(
        "msg_id", F.col("raw").alias("raw_message"), "error_code",
        detail.alias("error"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
    )
