"""JSON payloads of topic messages: shape, decoding, the strict contract and encoding.

All of it is built-in JSON and variant expressions, evaluated per row inside
the scan's projection: no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard import schema as S

JSON_WHITESPACE = " \t\n\r"

# Contract id: 32 hex digits, bare or hyphenated 8-4-4-4-12, optionally in
# braces or behind a 'urn:uuid:' prefix; no spaces.
_HEX32 = r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"
CONTRACT_UUID_PATTERN = rf"^(?:{_HEX32}|\{{{_HEX32}\}}|urn:uuid:{_HEX32})\z"
# ISO 8601 date-time text: date, 'T' (or space), time with optional seconds and
# fraction, optional zone. A bare date is accepted as midnight.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[Tt ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?(?:[Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)
# Decimal text: optional sign, digits with an optional point, optional exponent.
NUMERIC_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
NUMERIC_PARTS = r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
MAX_WHOLE_DIGITS = 10
MAX_DECIMALS = 2
# Years 1 to 9999.
EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)


def text(value: Column) -> Column:
    """Payload bytes read as UTF-8 text."""
    return value.cast("string")


def is_one_value(body: Column) -> Column:
    """Whether a text is one complete JSON value, with nothing after it.

    Inside an array it must be the only entry. A text with a bracket could close that array
    itself and open another; then it must also be the first of two entries.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    first = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    return F.coalesce(alone & (~F.contains(body, F.lit("]")) | first), F.lit(False))


def shape(value: Column, keys: Column | None = None) -> Column:
    """'null', 'empty', 'object', 'array', 'scalar' or 'malformed'.

    A value is an object or array only when the whole text, surrounding JSON
    white space aside, is one complete JSON value of that kind. ``keys`` may
    pass an already computed ``top_level_keys`` of the value to save a parse.
    """
    t = text(value)
    body = F.trim(t, F.lit(JSON_WHITESPACE))
    first = F.substring(body, 1, 1)
    last = F.substring(body, -1, 1)
    valid_utf8 = F.is_valid_utf8(t)
    parsed_keys = F.json_object_keys(body) if keys is None else keys
    one = is_one_value(body)
    is_object = (first == "{") & (last == "}") & parsed_keys.isNotNull() & one
    is_array = (first == "[") & (last == "]") & F.json_array_length(body).isNotNull() & one
    is_scalar = ~first.isin("{", "[") & F.try_parse_json(body).isNotNull() & one
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(~valid_utf8, F.lit("malformed"))
        .when(is_object, F.lit("object"))
        .when(is_array, F.lit("array"))
        .when(is_scalar, F.lit("scalar"))
        .otherwise(F.lit("malformed"))
    )


# What may follow a value of the outermost object up to its end: plain text, strings, and whole objects up to three deep.
_TEXT = r'[^{}"]++|"(?:[^"\\]++|\\.)*+"'
_REST = rf"(?:{_TEXT}|\{{(?:{_TEXT}|\{{(?:{_TEXT}|\{{(?:{_TEXT})*+\}})*+\}})*+\}})*+\}}\s*\z"


def _quote_numbers(t: Column, fields) -> Column:
    """Put quotes around bare numbers under these keys of the outermost object, which keeps their digits as sent."""
    number = rf'("(?:{"|".join(fields)})"\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}}])'
    nested = t.rlike(r"\{[^{]*+\{")
    return F.when(nested, F.regexp_replace(t, rf"{number}(?={_REST})", '$1"$2"')).otherwise(F.regexp_replace(t, number, '$1"$2"'))


def iso_time(t: Column) -> Column:
    """Instant of ISO 8601 date-time text or a bare date, else NULL; without a zone it is UTC."""
    return F.when(t.rlike(ISO_DATETIME_PATTERN), F.regexp_replace(t, r"^(.{10})[Tt ]", "$1T").try_cast("timestamp"))


def zoned_time(t: Column) -> Column:
    """The same, but a time of day needs a zone."""
    return F.when(t.rlike(r"^.{10}\z|(?:[Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)\z"), iso_time(t))


def decode_typed(value: Column) -> Column:
    """Struct of the eight fields with a timestamp and a decimal amount; what cannot be read is NULL.

    A repeated key takes its last value, readable or not. Amounts may hold commas and
    are rounded half up to cents. Times are ISO 8601 text with a zone, bare dates or whole
    epoch seconds.
    """
    t = text(value)
    json = F.when(is_one_value(t), _quote_numbers(t, [f for f in S.PAYLOAD_FIELDS if f != "event_ts"])).otherwise(F.lit(""))

    def typed(p: Column) -> Column:
        plain = F.regexp_replace(p["amount"], ",", "")
        ts = p["event_ts"]
        seconds = F.try_variant_get(ts, "$", "long")
        read = {
            "amount": F.when(plain.rlike(NUMERIC_PATTERN), plain.try_cast(S.AMOUNT_TYPE)),
            "event_ts": F.when(F.schema_of_variant(ts) == "STRING", zoned_time(F.try_variant_get(ts, "$", "string"))).when(
                (F.schema_of_variant(ts) == "BIGINT") & seconds.between(*EPOCH_SECONDS), F.timestamp_seconds(seconds)
            ),
        }
        return F.struct(*[read.get(f, p[f]).alias(f) for f in S.PAYLOAD_FIELDS])

    # Inside the array's transform the payload is parsed once for all fields.
    return F.transform(F.array(F.from_json(json, S.TEXT_AND_TIME_SCHEMA)), typed)[0]


def decode_strings(value: Column) -> Column:
    """Struct of the eight fields, all text: strings as sent, other JSON values as JSON text."""
    t = text(value)
    return F.from_json(F.when(is_one_value(t), _quote_numbers(t, S.PAYLOAD_FIELDS)).otherwise(F.lit("")), S.STRING_PAYLOAD_SCHEMA)


def decode_variants(value: Column) -> Column:
    """Struct of the eight fields as JSON values, keeping each token's type."""
    return F.from_json(text(value), S.VARIANT_PAYLOAD_SCHEMA)


def top_level_keys(value: Column) -> Column:
    """Keys of the outermost JSON object, repeats included; NULL if not an object."""
    return F.json_object_keys(text(value))


def _is_number_type(t: Column) -> Column:
    return F.coalesce(t.startswith("DECIMAL") | t.isin("BIGINT", "DOUBLE", "INT", "FLOAT", "SMALLINT", "TINYINT"), F.lit(False))


def with_amount_digits(df: DataFrame, amount: str, ok: str) -> DataFrame:
    """Add boolean ``ok``: numeric text with at most 10 whole digits and 2 decimals.

    Digits are counted as a normalised decimal counts them: leading zeros and
    trailing zeros are dropped first, and the exponent moves the point. Each
    step is its own projection so no regular expression runs twice per row.
    """
    a = F.col(amount)
    parts = df.withColumns(
        {
            "_ad_ok": a.rlike(NUMERIC_PATTERN),
            "_ad_whole": F.regexp_extract(a, NUMERIC_PARTS, 1),
            "_ad_frac": F.regexp_extract(a, NUMERIC_PARTS, 2),
            "_ad_exp": F.regexp_extract(a, NUMERIC_PARTS, 3),
        }
    )
    digits = parts.withColumns(
        {
            "_ad_digits": F.regexp_replace(F.concat("_ad_whole", "_ad_frac"), r"^0+", ""),
            "_ad_e": F.when(F.col("_ad_exp") == "", F.lit(0)).otherwise(F.col("_ad_exp").try_cast("int"))
            - F.length("_ad_frac"),
        }
    )
    sig = digits.withColumn("_ad_sig", F.regexp_replace("_ad_digits", r"0+\z", ""))
    n_sig = F.length("_ad_sig")
    exp_norm = F.col("_ad_e") + F.length("_ad_digits") - n_sig
    decimals = F.when((n_sig == 0) | (exp_norm >= 0), F.lit(0)).otherwise(-exp_norm)
    n_whole = F.when(n_sig == 0, F.lit(0)).otherwise(n_sig + exp_norm)
    fits = F.coalesce(F.col("_ad_ok") & (n_whole <= MAX_WHOLE_DIGITS) & (decimals <= MAX_DECIMALS), F.lit(False))
    return sig.withColumn(ok, fits).drop("_ad_ok", "_ad_whole", "_ad_frac", "_ad_exp", "_ad_digits", "_ad_e", "_ad_sig")


def with_contract_violations(df: DataFrame, value: str = "value", out: str = "violations") -> DataFrame:
    """Add ``out``: the sorted list of every way the payload breaks the strict event contract.

    Empty when it conforms; ['not_object'] when it is not a JSON object. A field
    name marks a missing or ill-formed field, 'extra:<key>' an unknown key.
    The payload is parsed once into variants (which keep each JSON token's
    type); the checks then read plain per-field columns.
    """
    parsed = df.withColumns(
        {"_cv_v": decode_variants(F.col(value)), "_cv_keys": top_level_keys(F.col(value))}
    ).withColumn("_cv_shape", shape(F.col(value), F.col("_cv_keys")))
    per_field = {}
    for f in S.PAYLOAD_FIELDS:
        v = F.col("_cv_v").getField(f)
        per_field[f"_cv_t_{f}"] = F.schema_of_variant(v)
        per_field[f"_cv_s_{f}"] = F.variant_get(v, "$", "string")
        per_field[f"_cv_a_{f}"] = v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(True))
    typed = parsed.withColumns(per_field)
    amount_is_value = F.coalesce(F.col("_cv_t_amount") == F.lit("STRING"), F.lit(False)) | _is_number_type(F.col("_cv_t_amount"))
    typed = with_amount_digits(
        typed.withColumn("_cv_amount", F.when(amount_is_value, F.col("_cv_s_amount"))), "_cv_amount", "_cv_amount_ok"
    )

    def t(f):
        return F.col(f"_cv_t_{f}")

    def s(f):
        return F.col(f"_cv_s_{f}")

    def is_str(f):
        return F.coalesce(t(f) == F.lit("STRING"), F.lit(False))

    def bad(f, ok):
        return F.when(F.col(f"_cv_a_{f}") | ~F.coalesce(ok, F.lit(False)), F.lit(f))

    def enum_ok(f, values):
        return is_str(f) & s(f).isin(*values)

    ts = s("event_ts")
    ts_ok = _is_number_type(t("event_ts")) | (
        is_str("event_ts")
        & (iso_time(ts).isNotNull() | ts.rlike(NUMERIC_PATTERN))
    )
    checks = [
        bad("event_id", is_str("event_id") & s("event_id").rlike(CONTRACT_UUID_PATTERN)),
        bad("event_type", enum_ok("event_type", S.EVENT_TYPES)),
        bad("event_ts", ts_ok),
        bad("source", enum_ok("source", S.SOURCES)),
        bad("account_id", is_str("account_id") & (F.length(s("account_id")) >= 1)),
        bad("amount", F.col("_cv_amount_ok")),
        bad("status", enum_ok("status", S.STATUSES)),
        F.when(F.col("_cv_v").getField("schema_version").isNotNull() & ~is_str("schema_version"), F.lit("schema_version")),
    ]
    known = F.array(*[F.lit(f) for f in S.PAYLOAD_FIELDS])
    extras = F.transform(
        F.array_distinct(F.array_except(F.col("_cv_keys"), known)), lambda k: F.concat(F.lit("extra:"), k)
    )
    found = F.array_compact(F.array(*checks))
    violations = F.when(F.col("_cv_shape") != "object", F.array(F.lit("not_object"))).otherwise(
        F.array_sort(F.concat(found, F.coalesce(extras, F.array().cast("array<string>"))))
    )
    helpers = ["_cv_v", "_cv_keys", "_cv_shape", "_cv_amount", "_cv_amount_ok", *per_field]
    return typed.withColumn(out, violations).drop(*helpers)


ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def iso_micros(ts: Column) -> Column:
    """Instant as 'yyyy-MM-ddTHH:mm:ss.ffffffZ' (session time zone must be UTC)."""
    return F.date_format(ts, ISO_MICROS_UTC)


def encode_event(
    schema_version: Column,
    event_id: Column,
    event_type: Column,
    event_ts: Column,
    source: Column,
    account_id: Column,
    amount: Column,
    status: Column,
) -> Column:
    """Compact JSON object of an event in wire order; NULL fields are left out.

    ``event_ts`` and ``amount`` are taken as already formatted text.
    """
    return F.to_json(
        F.struct(
            schema_version.alias("schema_version"),
            event_id.alias("event_id"),
            event_type.alias("event_type"),
            event_ts.alias("event_ts"),
            source.alias("source"),
            account_id.alias("account_id"),
            amount.alias("amount"),
            status.alias("status"),
        )
    )


def amount_text(amount: Column) -> Column:
    """Decimal amount as text with exactly two decimals ('-5.00')."""
    return amount.cast(S.AMOUNT_TYPE).cast("string")


def utf8_bytes(c: Column) -> Column:
    return F.encode(c, "UTF-8")
