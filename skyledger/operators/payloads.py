"""Parse, validate and flatten the forecast service's JSON responses.

Each payload is a single row, so validation and cleaning are narrow transformations. Only
deduplicating redeliveries needs a shuffle, and callers unaffected by duplicates skip that step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    assert_true,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    exists,
    explode,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from skyledger.functions.dates import is_bad_date, parse_date
from skyledger.functions.logic import any_of, holds, names_if_true
from skyledger.functions.numbers import parse_number, sorted_median
from skyledger.functions.rules import RULES, Rules
from skyledger.operators.cleaning import (
    MEDIAN_COLUMNS,
    impute_and_classify,
    has_few_splits,
    on_all_cores,
)
from skyledger.operators.groups import deduplicate_wide_rows
from skyledger.operators.ledger import unloaded_payloads
from skyledger.operators.groups import first_row_per_group
from skyledger.schema import (
    DATE,
    FEED_COLUMNS,
    FEED_COLUMN_MAP,
    FEED_TIME,
    FETCHED_AT,
    LOCATION_ID,
    PAYLOAD_ID,
    PAYLOAD_COLUMNS,
    select_required,
)

FETCH_KEYS = (PAYLOAD_ID, LOCATION_ID, FETCHED_AT)

# Sort keys that define payload arrival order.
PAYLOAD_ORDER = (FETCHED_AT, PAYLOAD_ID)

# Parse elements as strings, because a single "n/a" would null out an entire array of doubles.
_DAILY_SCHEMA = "daily: STRUCT<{}>".format(
    ", ".join(f"`{name}`: ARRAY<STRING>" for name in FEED_COLUMNS)
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Spark returns these strings, quotes included, for JSON numbers that overflow a double.
_INFINITY_LITERALS = ('"Infinity"', '"-Infinity"')


def get_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Return the latest payload for each location."""
    return first_row_per_group(
        payloads, [LOCATION_ID], [desc(name) for name in PAYLOAD_ORDER]
    )


def transport_error_conditions() -> dict[str, Column]:
    """Return the conditions for transport-level failures, keyed by rejection reason."""
    status = col("http_status")
    return {"no_response": status.isNull(), "http_error": status >= 400}


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Return payloads with their parsed `daily` arrays and a rejection `reason` (null if valid).

    The reason is the first match among no_response, http_error, bad_json, no_daily,
    missing_array, unequal_lengths and bad_date.
    """
    # Using a generator stops the optimizer from inlining the JSON parsing into every downstream filter.
    decoded = select_required(payloads, PAYLOAD_COLUMNS).withColumn(
        "decoded", explode(F.array(_parse_json_body(_DAILY_SCHEMA)))
    )
    daily = get("decoded.answers", 1)["daily"]
    times, *measures = arrays = [daily[name] for name in FEED_COLUMNS]
    # If a body does not match the schema, parse it again to check only its JSON syntax.
    well_formed = _is_single_json_object(col("decoded")) | exists(
        F.array(_parse_json_body()), _is_single_json_object
    )
    error_conditions = {
        **transport_error_conditions(),
        "bad_json": ~well_formed,
        "no_daily": daily.isNull(),
        "missing_array": any_of(array.isNull() for array in arrays),
        "unequal_lengths": any_of(size(array) != size(times) for array in measures),
        "bad_date": exists(times, lambda time: is_bad_date(time, parse_date(time))),
    }
    return decoded.select(
        *PAYLOAD_COLUMNS,
        daily.alias("daily"),
        coalesce(*names_if_true(error_conditions)).alias("reason"),
    )


def deduplicate_and_validate(
    payloads: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Deduplicate payloads, apply `validate_payloads` and null out the bodies of valid ones.

    Redeliveries are exact duplicate rows, so they are dropped before parsing, as are payloads
    already in the table's `ledger`. Other bodies are shuffled only if the input has too few splits.
    """
    df = select_required(payloads, PAYLOAD_COLUMNS)
    if has_few_splits(df):
        deduplicated = unloaded_payloads(on_all_cores(df), ledger).distinct()
    else:
        deduplicated = deduplicate_wide_rows(
            unloaded_payloads(df, ledger), [PAYLOAD_ID]
        )
    validated = validate_payloads(deduplicated)
    return validated.withColumn("body", when(isnotnull("reason"), col("body")))


def rejected_payloads(validated: DataFrame) -> DataFrame:
    """Return the distinct invalid payloads, unchanged, with their rejection reason."""
    return (
        validated.filter(isnotnull("reason"))
        .select(*PAYLOAD_COLUMNS, "reason")
        .distinct()
    )


def accepted_payloads(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid payloads. With `strict`, an invalid one fails the job instead of being skipped."""
    is_valid = isnull("reason")
    if strict:
        error_message = format_string(
            "payload %d is unusable: %s", PAYLOAD_ID, "reason"
        )
        is_valid = assert_true(is_valid, error_message).isNull()
    return validated.filter(is_valid).select(*FETCH_KEYS, "daily")


def explode_payloads(accepted: DataFrame) -> DataFrame:
    """Explode to one row per payload and array index, with a string time and numeric measures."""
    return _explode_daily_arrays(_parse_daily_arrays(accepted)).select(
        PAYLOAD_ID, "day_index", LOCATION_ID, FETCHED_AT, *FEED_COLUMNS
    )


def clean_payloads(accepted: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return cleaned daily rows, imputing missing values with each payload's own medians."""
    sorted_readings = {
        median: sort_array(array_compact(FEED_COLUMN_MAP[name]))
        for name, median in MEDIAN_COLUMNS.items()
    }
    with_medians = (
        _parse_daily_arrays(accepted)
        .withColumns(sorted_readings)
        .withColumns({median: sorted_median(col(median)) for median in sorted_readings})
    )
    parsed = (
        _explode_daily_arrays(with_medians)
        .withColumnsRenamed({source: name for name, source in FEED_COLUMN_MAP.items()})
        .withColumn(DATE, parse_date(col(FEED_TIME)))
    )
    return impute_and_classify(parsed, [*FETCH_KEYS, "day_index"], rules)


def _parse_json_body(*fields: str) -> Column:
    """Parse the given fields of the body, wrapping it in an array between two sentinel objects.

    Spark stops parsing after the first JSON value. The array forces it to continue, so trailing
    text after a complete object is detected. The sentinels hold the body's hash, which the body
    cannot contain, so a body that closes the array early or opens another cannot spoof them.
    """
    sentinel = concat(lit('{"seal":"'), _body_sentinel(), lit('"}'))
    envelope = concat(
        lit('{"answers":['), concat_ws(",", sentinel, "body", sentinel), lit("]}")
    )
    element_fields = ", ".join(["seal: STRING", *fields])
    schema = f"answers ARRAY<STRUCT<{element_fields}>>, unreadable STRING"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _body_sentinel() -> Column:
    return xxhash64("body").cast("string")


def _is_single_json_object(decoded: Column) -> Column:
    before, body, after = (get(decoded["answers"], index) for index in range(3))
    sentinels_match = (before["seal"] == _body_sentinel()) & (
        after["seal"] == before["seal"]
    )
    return holds(decoded["unreadable"].isNull() & sentinels_match & body.isNotNull())


def _parse_numeric_element(text: Column) -> Column:
    unquoted = when(text.isin(*_INFINITY_LITERALS), btrim(text, lit('"')))
    return coalesce(parse_number(text), unquoted.cast("double"))


def _parse_daily_arrays(accepted: DataFrame) -> DataFrame:
    daily = col("daily")
    return accepted.select(
        *FETCH_KEYS,
        daily[FEED_TIME].alias(FEED_TIME),
        *(
            transform(daily[name], _parse_numeric_element).alias(name)
            for name in FEED_COLUMN_MAP.values()
        ),
    )


def _explode_daily_arrays(df: DataFrame) -> DataFrame:
    passthrough_columns = [name for name in df.columns if name not in FEED_COLUMNS]
    days = posexplode(arrays_zip(*FEED_COLUMNS)).alias("day_index", "day")
    return df.select(*passthrough_columns, days).select(
        *passthrough_columns, "day_index", "day.*"
    )
