"""Format-preserving pseudonymization of PII using a keyed Feistel permutation.

A card number maps to another valid card number, and a date to another date. For a given secret, the
mapping is one-to-one and consistent across documents, and needs no lookup table. The operator is a
single Spark expression, with no shuffle and no Python on the executors.

The secret is a literal in the query plan, so protect plans and event logs like the secret itself.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.parsing import let
from larder.llm.personal_formats import FORMATS, PiiFormat, fill

_FEISTEL_ROUNDS = tuple(range(10))


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    kinds_column: str | None = None,
) -> DataFrame:
    """Replace valid PII values in each ``text``, preserving its length and all other content.

    Candidates that fail validation, such as a wrong check digit or 30 February, are left unchanged
    and do not block an overlapping valid match. When valid matches overlap, the earlier format
    takes precedence, then the leftmost match. ``05/01/1987`` is parsed month first and
    ``05.01.1987`` day first. Null and empty texts are unchanged, and long texts are searched in
    full. All rows, including duplicates, and all other columns are preserved. Empty input gives
    empty output.

    Args:
        docs: DataFrame with a ``text`` column.
        secret: Permutation key. Anyone who has it can :func:`restore` the texts.
        formats: PII formats to detect, in priority order.
        kinds_column: Optional output column listing the kind of each replaced value. Overwrites
            any existing column of that name.
    """
    rewritten = _rewrite_text(F.col("text"), formats, secret, direction=1)
    if kinds_column is None:
        return docs.withColumn("text", rewritten["text"])
    result = F.col(kinds_column)
    output_columns = {"text": result["text"], kinds_column: result["kinds"]}
    return docs.withColumn(kinds_column, rewritten).withColumns(output_columns)


def restore(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same secret and formats.

    This can fail only if a pseudonym happens to combine with adjacent digit groups to form another
    valid value.
    """
    return docs.withColumn(
        "text", _rewrite_text(F.col("text"), formats, secret, direction=-1)["text"]
    )


def _rewrite_text(
    text: Column, formats: Sequence[PiiFormat], secret: str, direction: int
) -> Column:
    """Return a struct of the rewritten ``text`` and the ``kinds`` of the replaced values."""
    if not secret:
        raise ValueError("the secret must not be empty")
    pii_regex = "|".join(
        f"{prefix}(?:{'|'.join(fmt.pattern for fmt in group)})"
        for prefix, group in groupby(formats, lambda fmt: fmt.opening)
    )
    # An overlapping candidate can start only at a digit group, and may extend over later groups.
    span_regex = (
        rf"(?:{pii_regex})(?:(?<=[ (]\w{{1,8}})(?:[ ./-](?:{pii_regex}|\d++))*+)?+"
    )

    def rewrite(span: Column) -> Column:
        def build_candidate(value: Column, start: Column) -> Column:
            return _build_replacement(value, start, formats, secret, direction)

        marked = F.split(F.regexp_replace(span, f"(?={pii_regex}).", "\n"), "")
        starts = F.array_compact(
            F.transform(marked, lambda char, i: F.when(char == "\n", i + 1))
        )
        values = F.regexp_extract_all(span, F.lit(f"(?=({pii_regex}))."), 1)
        return let(
            _drop_overlaps(F.zip_with(values, starts, build_candidate)),
            partial(_apply_replacements, span),
        )

    def assemble(spans: Column) -> Column:
        new_text = F.when(
            F.size(spans) > 0, fill(text, span_regex, spans["text"])
        ).otherwise(text)
        return F.struct(
            new_text.alias("text"), F.flatten(spans["kinds"]).alias("kinds")
        )

    # Prefilter on a digit or "@": every format contains one, and this check is much cheaper.
    filtered = F.when(text.rlike(r"[\d@]"), text).otherwise("")
    return let(
        F.transform(F.regexp_extract_all(filtered, F.lit(span_regex), 0), rewrite),
        assemble,
    )


def _drop_overlaps(candidates: Column) -> Column:
    """Greedily select valid, non-overlapping candidates by format order, then start position."""

    def add_if_disjoint(chosen: Column, candidate: Column) -> Column:
        def overlaps(existing: Column) -> Column:
            ends = (
                match["start"] + F.length(match["value"])
                for match in (existing, candidate)
            )
            return F.greatest(existing["start"], candidate["start"]) < F.least(*ends)

        return F.when(F.exists(chosen, overlaps), chosen).otherwise(
            F.array_append(chosen, candidate)
        )

    valid = F.filter(candidates, lambda match: match["format"].isNotNull())
    empty = F.array().cast(
        "array<struct<format: int, start: int, value: string, kind: string>>"
    )
    return F.aggregate(F.sort_array(valid), empty, add_if_disjoint)


def _apply_replacements(text: Column, chosen: Column) -> Column:
    new_text = F.aggregate(
        chosen, text, lambda acc, x: F.overlay(acc, x["value"], x["start"])
    )
    return F.struct(new_text.alias("text"), chosen["kind"].alias("kinds"))


def _build_replacement(
    value: Column,
    start: Column,
    formats: Sequence[PiiFormat],
    secret: str,
    direction: int,
) -> Column:
    """Return a candidate's ``format`` (null if invalid), ``start``, new ``value`` and ``kind``."""

    def matches(fmt: PiiFormat) -> Column:
        return F.when(value.rlike(rf"^(?:{fmt.pattern})\z"), fmt.is_valid(value))

    def replace(chosen: Column) -> Column:
        def dispatch(build: Callable[[PiiFormat], Column | str]) -> Column:
            cases = (F.when(chosen == i, build(fmt)) for i, fmt in enumerate(formats))
            return F.coalesce(*cases)

        kind = dispatch(lambda fmt: fmt.kind)
        symbols = dispatch(lambda fmt: fmt.read(value))
        permuted = _feistel_permute(
            symbols, F.concat_ws("|", F.lit(secret), kind), direction
        )
        new_value = let(
            permuted, lambda numbers: dispatch(lambda fmt: fmt.write(value, numbers))
        )
        fields = {"format": chosen, "start": start, "value": new_value, "kind": kind}
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    return let(
        F.coalesce(*(F.when(matches(fmt), i) for i, fmt in enumerate(formats))), replace
    )


def _feistel_permute(symbols: Column, key: Column, direction: int) -> Column:
    """Permute the symbols and return their numeric values; ``direction=-1`` applies the inverse.

    The two halves are the symbols at even and odd positions. Each round shifts one half, modulo
    each symbol's range, by a keyed SHA-256 of the other half, which makes the round invertible.
    """

    def apply_round(state: Column, round_id: Column) -> Column:
        fixed_half = F.filter(state["number"], lambda _, i: (i + round_id) % 2 == 1)

        def shift_symbol(symbol: Column, i: Column, round_hash: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", round_hash, i), 256)
            shift = direction * F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            offset = F.pmod(
                symbol["number"] - symbol["low"] + shift, symbol["size"]
            ).cast("int")
            shifted = symbol.withField("number", symbol["low"] + offset)
            return F.when((i + round_id) % 2 == 0, shifted).otherwise(symbol)

        return let(
            F.sha2(
                F.concat_ws(
                    "|", key, round_id, F.size(state), fixed_half.cast("array<string>")
                ),
                256,
            ),
            lambda round_hash: F.transform(
                state, lambda x, i: shift_symbol(x, i, round_hash)
            ),
        )

    return F.aggregate(F.lit(list(_FEISTEL_ROUNDS[::direction])), symbols, apply_round)[
        "number"
    ]
