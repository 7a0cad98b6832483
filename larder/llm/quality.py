"""Rule-based quality filtering that compiles a list of thresholds into one Spark expression.

There is no shuffle and no Python on the executors. A document of ``n`` words takes ``O(n log n)``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.parsing import let
from larder.llm.expressions import WORD_PATTERN, text_or_empty

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by at this are from or an have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los se del las por con no una su para es al lo
    """.split())

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
_COUNT_NAMES = {count for pair in RATIOS.values() for count in pair}
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Threshold:
    """The inclusive range of accepted values for one count or ratio."""

    metric: str
    minimum: float = 0
    maximum: float = float("inf")

    def __post_init__(self):
        if self.metric not in _COUNT_NAMES | RATIOS.keys():
            raise ValueError(f"unknown quality metric: {self.metric}")


# Based on the web-text rules of Rae et al. (2021), "Scaling Language Models", appendix A.
THRESHOLDS = (
    Threshold("n_words", minimum=50),
    Threshold("mean_word_length", minimum=3, maximum=10),
    Threshold("symbol_ratio", maximum=0.1),
    Threshold("stop_word_ratio", minimum=0.06),
    Threshold("letter_word_ratio", minimum=0.8),
    Threshold("capital_ratio", maximum=0.4),
    Threshold("repeat_word_ratio", maximum=0.5),
    Threshold("dup_line_ratio", maximum=0.4),
    Threshold("bullet_line_ratio", maximum=0.9),
    Threshold("ellipsis_line_ratio", maximum=0.3),
)


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ratios and ``failed_rules`` in ``thresholds`` order.

    Null texts are treated as empty, and a ratio with a zero denominator is 0. Thresholds are
    inclusive. Rows are evaluated independently and in full, so null ids, duplicate rows and long
    texts need no special handling. Other columns are ignored, and empty input gives empty output.
    """
    assessment = _build_assessment(thresholds, stop_words)
    return docs.select("doc_id", assessment.alias("assessment")).select(
        "doc_id", "assessment.*"
    )


def keep_good_documents(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that pass every :func:`assess_quality` rule, preserving all columns."""
    return docs.filter(
        F.size(_build_assessment(thresholds, stop_words)["failed_rules"]) == 0
    )


def _build_assessment(
    thresholds: Sequence[Threshold], stop_words: Sequence[str]
) -> Column:
    def evaluate(counts: Column) -> Column:
        metrics = {name: counts[name] for name in sorted(_COUNT_NAMES)}
        for name, (numer, denom) in RATIOS.items():
            metrics[name] = F.coalesce(
                F.try_divide(counts[numer], counts[denom]), F.lit(0.0)
            )
        failed = [
            F.when(
                ~metrics[rule.metric].between(rule.minimum, rule.maximum), rule.metric
            )
            for rule in thresholds
        ]
        metrics["failed_rules"] = F.array_compact(
            F.array(*failed).cast("array<string>")
        )
        return F.struct(*(value.alias(name) for name, value in metrics.items()))

    text = text_or_empty()
    parsed = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        let(
            parsed,
            lambda doc: _compute_counts(text, doc["words"], doc["lines"], stop_words),
        ),
        evaluate,
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    # Both predicates run the cheap check first, which short-circuits for most words.
    def is_stop_word(word: Column) -> Column:
        max_length = max(map(len, stop_words), default=0)
        return (F.length(word) <= max_length) & F.lower(word).isin(*stop_words)

    def has_letter(word: Column) -> Column:
        return word.between("a", "z") | word.rlike(r"\p{L}")

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(F.filter(words, is_stop_word)),
        "n_letter_words": F.size(F.filter(words, has_letter)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^[ \t]*[-*•‣◦] "),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)[ \t\r]*\z"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. All n-grams are first sorted as packed integers, with
    the hash in the high bits and the start index in the low bits. Only the few that share a hash
    are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def get_positions(ngram: Column) -> Column:
        return F.array(*(ngram["start"] + offset for offset in range(_WINDOW_WORDS)))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _find_duplicates(
        F.transform(first_words, pack_ngram), lambda x: F.shiftright(x, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, unpack_ngram), lambda x: x["words"]
    )
    return F.size(F.array_distinct(F.flatten(F.transform(duplicates, get_positions))))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate ``key``. Values must sort by that key first."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)
