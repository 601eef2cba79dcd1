"""Trip messages: encoding for the topic, envelope decoding and JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabsight.operators.quality import is_complete
from cabsight.operators.skew import join_summary
from cabsight.schemas import FLOAT_FIELDS, POSITION_COLUMNS, STRING_FIELDS, TRIP_COLUMNS, TRIP_SCHEMA

# A payload must be one JSON object and nothing after it.
_OBJECT_TEXT = r"(?s)^\s*\{.*\}\s*$"
# Spark reads the quoted words NaN / Infinity as numbers; the message format
# only allows the bare tokens, so a quoted one is treated as a wrong type.
_QUOTED_SPECIAL = r'"\s*:\s*"[+-]?(?:NaN|Infinity|INF|Inf)"'
# Text of a JSON number, bare special word, boolean, object or array (what a non-string member becomes).
_NON_STRING_TEXT = (r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$"
                    r"|^(?:true|false|NaN|[+-]?(?:Infinity|INF))$|^[\[{]")
# Float fields whose value to_json wrote as a quoted special word.
_QUOTED_SPECIAL_MEMBER = (
    r'(?<!\\)("(?:' + "|".join(FLOAT_FIELDS) + r')":)"(NaN|Infinity|-Infinity)"'
)


def encode_payload(fields: list[str] = TRIP_COLUMNS) -> Column:
    """The trip as one JSON object text, NaN and infinities as bare tokens."""
    text = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, _QUOTED_SPECIAL_MEMBER, "$1$2")


def encode_messages(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One ``payload`` text per trip, plus the ``keep`` columns (e.g. file and line)."""
    return trips.select(*(keep or []), encode_payload().alias("payload"))


def decode_envelope(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Payload bytes to UTF-8 text (invalid sequences become U+FFFD) and the broker time.

    Message coordinates and the ``keep`` columns are carried along; every message keeps its own row.
    """
    return messages.select(
        *POSITION_COLUMNS,
        *(keep or []),
        F.make_valid_utf8(F.col("payload").cast("string")).alias("json_str"),
        F.col("broker_ts").alias("kafka_timestamp"),
    )


def is_object_text(json_str: Column) -> Column:
    return json_str.isNotNull() & json_str.rlike(_OBJECT_TEXT)


def parse_messages(decoded: DataFrame, keep_status: bool = False,
                   keep: list[str] | None = None) -> DataFrame:
    """Apply the fixed 18-field schema to ``json_str``; never fails on a bad message.

    A payload that is not one complete JSON object yields a row of NULL fields.
    A member of the wrong JSON type (a quoted number, say) is NULL on its own.
    The struct is expanded through a generator so the JSON is parsed once per
    row even when later filters touch many fields. ``keep_status`` adds
    ``parse_status``: ``null_payload``, ``unparseable`` or ``parsed``. ``keep`` names further
    columns of ``decoded`` to carry along.
    """
    lead = [*POSITION_COLUMNS, *(keep or [])]
    # As the only element of an array, text after the object is bad syntax, and
    # so are single quotes; a second object makes the array longer.
    text = F.col("json_str")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(TRIP_SCHEMA),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    # A bracket could close that array early. As a member of an object it can't.
    single = F.when(text.contains("]"), F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()).otherwise(True)
    none = F.struct(F.lit(0).alias("n"), F.lit(None).cast(TRIP_SCHEMA).alias("trip"))
    parsed = F.aggregate(F.when(is_object_text(text), F.when(single, listed)), none,
                         lambda seen, trip: F.struct((seen["n"] + 1).alias("n"), trip.alias("trip")),
                         lambda seen: F.when(seen["n"] == 1, seen["trip"]))
    # The generator yields the parsed struct as one column, so the status and
    # every field below read it without parsing again.
    generated = decoded.select(*lead, "kafka_timestamp", "json_str",
                               F.inline(F.array(F.struct(parsed.alias("_trip")))))
    extra = [F.col("json_str")]
    if keep_status:
        extra.append(F.when(F.col("json_str").isNull(), F.lit("null_payload"))
                     .when(F.col("_trip").isNull(), F.lit("unparseable"))
                     .otherwise(F.lit("parsed")).alias("parse_status"))
    out = generated.select(*lead, "kafka_timestamp", *extra,
                           *[F.col("_trip")[c].alias(c) for c in TRIP_COLUMNS])
    fixes = {}
    for name in FLOAT_FIELDS:
        c = F.col(name)
        quoted = F.col("json_str").rlike('"' + name + _QUOTED_SPECIAL)
        fixes[name] = F.when((F.isnan(c) | (F.abs(c) == float("inf"))) & quoted,
                             F.lit(None).cast("float")).otherwise(c)
    for name in STRING_FIELDS:
        # Spark renders a number, boolean, object or array member of a string
        # field as its text. Such text is rare, so the raw payload is only
        # searched for a quoted member when the value looks like one. A member inside another
        # may have the same name, so the type of the outer one decides where it can be told.
        c = F.col(name)
        quoted = F.col("json_str").rlike('"' + name + r'"\s*:\s*"')
        kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("json_str"), f"$.{name}", "variant"))
        text_member = F.when(~quoted, False).otherwise(F.coalesce(kind == "STRING", F.lit(True)))
        fixes[name] = F.when(c.rlike(_NON_STRING_TEXT), F.when(text_member, c)).otherwise(c)
    out = out.withColumns(fixes)
    cols = [*lead, *TRIP_COLUMNS, "kafka_timestamp"]
    if keep_status:
        cols.append("parse_status")
    return out.select(*cols)


FATES = ["null_payload", "unparseable", "incomplete", "complete"]


def message_fates(messages: DataFrame) -> DataFrame:
    """Count messages by fate: null_payload, unparseable, incomplete or complete.

    One aggregation pass; all four categories are always reported, 0 included.
    """
    parsed = parse_messages(decode_envelope(messages), keep_status=True)
    status = F.col("parse_status")
    ok = status == "parsed"
    counts = parsed.agg(
        F.count_if(status == "null_payload").alias("null_payload"),
        F.count_if(status == "unparseable").alias("unparseable"),
        F.count_if(ok & ~is_complete()).alias("incomplete"),
        F.count_if(ok & is_complete()).alias("complete"),
    )
    pairs = ", ".join(f"'{f}', {f}" for f in FATES)
    return counts.selectExpr(f"stack({len(FATES)}, {pairs}) as (category, message_count)")


def message_digest(payload: Column) -> Column:
    """SHA-256 of the payload bytes: a 32-byte stand-in for the payload as a key."""
    return F.unhex(F.sha2(payload, 256))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Messages whose payload repeats an earlier message, with that earliest copy.

    Messages are ordered by broker time, partition, offset. Copies are found by
    grouping on a SHA-256 digest of the payload: the partial aggregate keeps
    one candidate per digest and task, and only 32-byte keys shuffle. Only
    digests seen twice are joined back, and the copies of each are spread over
    many tasks, so a payload may be repeated across a third of the topic.
    """
    keyed = (messages.filter(F.col("payload").isNotNull())
             .select("topic_partition", "message_offset", "broker_ts",
                     message_digest(F.col("payload")).alias("digest")))
    first = (keyed.groupBy("digest")
             .agg(F.min(F.struct("broker_ts", "topic_partition", "message_offset")).alias("first"),
                  F.count(F.lit(1)).alias("copies"))
             .filter(F.col("copies") > 1)
             .select("digest",
                     F.col("first.topic_partition").alias("first_partition"),
                     F.col("first.message_offset").alias("first_offset")))
    return (join_summary(keyed, first, ["digest"], POSITION_COLUMNS)
            .filter((F.col("topic_partition") != F.col("first_partition"))
                    | (F.col("message_offset") != F.col("first_offset")))
            .select("topic_partition", "message_offset", "first_partition", "first_offset"))


def unpublished_trips(accepted: DataFrame, published: DataFrame) -> DataFrame:
    """Accepted trips with fewer messages than accepted lines, so that they can be sent again.

    Lines and messages are matched by the 18 trip fields alone, NULL and NaN each equal to
    themselves. One row per distinct trip: the fields, ``accepted_lines``, ``messages``
    and ``missing``. Both sides are counted in one aggregation, without a join.
    """
    def side(trips: DataFrame, lines: int) -> DataFrame:
        return trips.select(*TRIP_COLUMNS, F.lit(lines).alias("_line"))

    return (side(accepted, 1).unionByName(side(published, 0)).groupBy(*TRIP_COLUMNS)
            .agg(F.sum("_line").alias("accepted_lines"), F.sum(1 - F.col("_line")).alias("messages"))
            .withColumn("missing", F.col("accepted_lines") - F.col("messages")).filter(F.col("missing") > 0))
