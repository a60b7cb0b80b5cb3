"""The feed's wire format: each message is a UTF-8 encoded JSON string containing an entire CSV file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, btrim, expr, from_json, lit, to_json

from storyatlas.operators.scraped_csv import parse_records

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def encode(payload: Column | str) -> Column:
    """Serialize a text payload to message bytes."""
    json_array = to_json(array(payload))
    return btrim(json_array, lit("[]")).cast("binary")


def decode(messages: DataFrame) -> DataFrame:
    """Decode ``msg_value``, adding a ``status`` and, when the status is ``ok``, the ``payload``.

    The error statuses are ``no_value``, ``bad_utf8``, ``bad_json`` and ``not_string``.
    """
    # Spark cannot parse a top-level JSON scalar and ignores trailing content. Wrap the value in an array
    # with its digest as a sentinel, which is the second element only if the input was exactly one JSON value.
    wrapped_json = expr(
        """concat('[', string(msg_value), ',"', md5(msg_value), '"]')"""
    )
    status_expr = r"""CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN NOT is_valid_utf8(string(msg_value)) THEN 'bad_utf8'
        WHEN get(parsed, 1) IS DISTINCT FROM md5(msg_value) THEN 'bad_json'
        WHEN NOT startswith(trim(LEADING ' \t\r\n' FROM string(msg_value)), '"') THEN 'not_string'
        ELSE 'ok' END"""
    return (
        messages.withColumn(
            "parsed", from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS)
        )
        .withColumn("status", expr(status_expr))
        .selectExpr(
            "* EXCEPT (parsed)", "IF(status = 'ok', parsed[0], NULL) AS payload"
        )
    )


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` and count ``deliveries``. Duplicates are combined before the shuffle."""
    return deliveries.groupBy("message_id").agg(
        expr("any_value(sent_at) AS sent_at"),
        expr("count(*) AS deliveries"),
        expr("any_value(msg_value) AS msg_value"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and parse their payloads into valid and rejected records.

    A message that cannot be decoded is rejected entirely, with its status as the reason.
    ``rejected_text`` is binary here to preserve the raw bytes of such messages.
    """
    decoded_df = decode(messages).selectExpr(
        "* EXCEPT (msg_value)", "IF(status = 'ok', NULL, msg_value) AS msg_value"
    )
    return (
        parse_records(decoded_df, "payload")
        .withColumns(
            {
                "reason": expr("IF(status = 'ok', reason, status)"),
                "rejected_text": expr("coalesce(msg_value, binary(rejected_text))"),
            }
        )
        .drop("status", "msg_value")
    )
