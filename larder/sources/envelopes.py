"""Parse each feed response once, yielding either all its entries or a failure reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.json_values import (
    is_json,
    read_json,
    parse_strict_array,
    parse_strict_array_fields,
)
from larder.functions.parsing import let
from larder.schemas import KINDS, PRODUCTS
from larder.sources.replies import (
    INVALID_JSON,
    allow_duplicate_json_keys,
    transport_failure,
)
from larder.storage.scratch import materialize

# The keys under which a response may wrap its records, in order of precedence.
ENVELOPE_KEYS = ("data", "items", "results", "records", "result")
PRODUCT_ENVELOPE = "items"

# Valid JSON with a single entry above 128 MB, or nested more than 1,000 levels deep.
PARSER_LIMIT_EXCEEDED = "beyond the parser's limits"


def parse_responses(responses: DataFrame, products_first: bool = True) -> DataFrame:
    """Replace each response's ``body`` with its ``envelope`` and ``entries``, or a ``failure``.

    Entries come from a top-level array, else the first array under an envelope key, else the
    object itself; a scalar has none. For duplicate JSON keys, the last value is used.
    With ``products_first``, ``items`` takes precedence for the products feed. The added ``kind``
    column is the feed's name if it is one of the four inputs.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    body, feed = F.col("body"), F.col("feed")
    prefer_items = (feed == PRODUCTS.name) & F.lit(products_first)
    content = F.coalesce(
        _parse_content_fast(body, prefer_items),
        _parse_content_fallback(body, prefer_items),
    )

    def build_outcome(parsed_body: Column) -> Column:
        failure = transport_failure().when(parsed_body.isNull(), INVALID_JSON)
        failure = failure.when(
            parsed_body["entries"].isNull(), PARSER_LIMIT_EXCEEDED
        ).alias("failure")
        return F.struct(
            failure,
            *(parsed_body[name].alias(name) for name in ("envelope", "entries")),
        )

    parsed = let(F.when(transport_failure().isNull(), content), build_outcome)
    kind = F.when(feed.isin([input_kind.name for input_kind in KINDS]), feed).alias(
        "kind"
    )
    return responses.select(
        *responses.drop("body").columns, kind, F.inline(F.array(parsed))
    )


def materialize_parsed_responses(
    responses: DataFrame, products_first: bool = True
) -> DataFrame:
    """Materialize :func:`parse_responses` for jobs that need both the outcomes and the entries."""
    return materialize(parse_responses(responses, products_first), partition_by="kind")


def filter_failed_responses(responses: DataFrame) -> DataFrame:
    """Keep the parsed responses that have a ``failure``."""
    return responses.filter(F.col("failure").isNotNull()).drop(
        "kind", "envelope", "entries"
    )


def _parse_content_fast(body: Column, prefer_items: Column) -> Column:
    """Parse in one pass. Return null for invalid JSON, a scalar or a non-array envelope value."""

    def wrap_if_parsed(envelope: str, entries: Column) -> Column:
        return F.when(entries.isNotNull(), _build_content_struct(envelope, entries))

    def unwrap_object(arrays: Column) -> Column:
        candidates = {key: wrap_if_parsed(key, arrays[key]) for key in ENVELOPE_KEYS}
        return F.when(
            arrays.isNotNull(), _coalesce_envelopes(body, candidates, prefer_items)
        )

    array_content = let(
        parse_strict_array(body), lambda entries: wrap_if_parsed("array", entries)
    )
    object_content = let(parse_strict_array_fields(body, ENVELOPE_KEYS), unwrap_object)
    return F.when(_starts_with_bracket(body, "["), array_content).when(
        _starts_with_bracket(body, "{"), object_content
    )


def _parse_content_fallback(body: Column, prefer_items: Column) -> Column:
    """Detect the envelope even if its entries cannot be parsed. Return null for invalid JSON."""

    def parse_envelope(key: str) -> Column:
        text, string_array, entries = (
            read_json(body, f"{key} {data_type}")[key]
            for data_type in ("string", "array<string>", "array<variant>")
        )
        return F.when(
            text.startswith("[") & string_array.isNotNull(),
            _build_content_struct(key, entries),
        )

    object_content = _coalesce_envelopes(
        body, {key: parse_envelope(key) for key in ENVELOPE_KEYS}, prefer_items
    )
    content = (
        F.when(_starts_with_bracket(body, "{"), object_content)
        .when(
            _starts_with_bracket(body, "["), _build_content_struct("array", F.lit(None))
        )
        .otherwise(_build_content_struct("scalar", F.array()))
    )
    return F.when(is_json(body), content)


def _coalesce_envelopes(
    body: Column, candidates: dict[str, Column], prefer_items: Column
) -> Column:
    single_object = _build_content_struct(
        "object", parse_strict_array(F.concat(F.lit("["), body, F.lit("]")))
    )
    return F.coalesce(
        F.when(prefer_items, candidates[PRODUCT_ENVELOPE]),
        *candidates.values(),
        single_object,
    )


def _build_content_struct(envelope: str, entries: Column) -> Column:
    typed_entries = entries.cast("array<variant>")
    return F.struct(F.lit(envelope).alias("envelope"), typed_entries.alias("entries"))


def _starts_with_bracket(body: Column, bracket: str) -> Column:
    """Check for an opening bracket. The regex decodes the body, so it only runs on padded ones."""
    has_leading_whitespace = body < "!"
    return body.startswith(bracket) | has_leading_whitespace & body.rlike(
        rf"^\s*+\{bracket}"
    )
