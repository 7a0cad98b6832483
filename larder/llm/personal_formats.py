"""PII formats and the rules for detecting, validating, parsing and formatting each one.

A value is parsed into *symbols*, each a number with its allowed range. Substituting any numbers in
those ranges preserves the format: the result is valid and has the same kind, length and punctuation.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.parsing import let

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR = r"(?:19|20)\d\d"
_LETTER_OR_DIGIT = "[A-Za-z0-9]"
_FIRST_DAY = "1900-01-01"
# The years 1900 to 2099 have 73,049 days, which is the product of these two numbers.
_DAY_FACTORS = (17, 4297)
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Month names in English (full and abbreviated), German, French and Spanish.
_MONTHS = """
    january february march april may june july august september october november december
    jan feb mar apr jun jul aug sep sept oct nov dec
    januar februar märz mai juni juli oktober dezember
    janvier février mars avril juin juillet août septembre octobre novembre décembre
    enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre
"""
_MONTH = rf"(?iu:{'|'.join(_MONTHS.split())})\.?"
_FEBRUARY = "(?iu)f[eé][bv]"
_ORDINAL = r"(?<=\d)(?:st|nd|rd|th)"
_DAY = rf"(?:3[01]|[12]\d|0?[1-9])(?:{_ORDINAL})?"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII.

    Attributes:
        kind: PII type. Formats of the same kind map equal values to the same pseudonym.
        pattern: Java regex that matches candidates. Every match contains a digit or an at sign.
        read: Parses a value into an array of ``(number, low, size)`` symbols.
        write: Rebuilds a value with its symbols replaced by the given array of numbers.
        is_valid: Additional validation beyond the pattern, such as a check digit.
        opening: Cheap regex precheck that matches at the start of every candidate. Formats that
            share a precheck are all skipped after a single failed attempt.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = F.isnotnull
    opening: str = r"(?=[\dA-Z(+])"


def fill(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the first matches of ``pattern`` in ``text`` with ``replacements``, in order."""

    def interleave(values: Column) -> Column:
        gaps = F.split(text, F.lit(pattern), F.size(values) + 1)
        return F.concat_ws(
            "", F.zip_with(gaps, values, lambda gap, new: F.concat_ws("", gap, new))
        )

    return let(replacements.cast("array<string>"), interleave)


def _with_boundaries(pattern: str) -> str:
    """Prevent matches inside a word or a longer number with dots, dashes or slashes.

    Only cased letters count as part of a word, as other scripts write numbers without spaces.
    """
    return rf"(?<![\p{{LC}}\d_])(?<!\d[./-])(?:{pattern})(?![\p{{LC}}\d_]|[.-]\d)"


def _iban_pattern() -> str:
    """Build the IBAN regex.

    An IBAN written in groups of four ends at its country's length, excluding any following words.
    """

    def grouped_pattern(length: int, countries: str) -> str:
        groups, remainder = divmod(length - 4, 4)
        last_group = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{groups}}}{last_group}"

    spaced = "|".join(grouped_pattern(*entry) for entry in _IBAN_COUNTRIES.items())
    return rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z\d]{{15,34}}|{spaced})"


def _international_pattern() -> str:
    """Build the regex for international phone numbers.

    A space ends a complete number, so that a following number is not captured. A number is complete
    at eleven digits (ten in Denmark, Norway and Singapore), or after six consecutive digits.
    """
    digit = r"(?:(?:[.-]|(?<!\d{6}) \(?|\(|\) ?)?\d)"
    return rf"\+(?:(?=4[57]|65)\d{digit}{{9,14}}?|[2-9](?:{digit}{{10,14}}?|{digit}{{7,9}}))"


def _symbol(number: Column, low: Column | int, size: int) -> Column:
    return F.struct(
        number.cast("int").alias("number"),
        F.lit(low).alias("low"),
        F.lit(size).alias("size"),
    )


def _numbers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _digit_symbols(digits: Column) -> Column:
    return F.transform(digits, lambda digit: _symbol(digit, 0, 10))


def _read_characters(value: Column) -> Column:
    """Parse ASCII digits as 0-9 and letters of either case as 10-35, preserving character class."""

    def to_symbol(char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return F.when(number < 10, _symbol(number, 0, 10)).otherwise(
            _symbol(number, 10, 26)
        )

    return F.transform(
        F.regexp_extract_all(value, F.lit(_LETTER_OR_DIGIT), 0), to_symbol
    )


def _write_characters(value: Column, numbers: Column) -> Column:
    def to_char(original: Column, number: Column) -> Column:
        uppercase = F.conv(number.cast("string"), 10, 36)
        return F.when(original >= "a", F.lower(uppercase)).otherwise(uppercase)

    originals = F.slice(
        F.regexp_extract_all(value, F.lit(_LETTER_OR_DIGIT), 0), 1, F.size(numbers)
    )
    return fill(value, _LETTER_OR_DIGIT, F.zip_with(originals, numbers, to_char))


def _read_email(value: Column) -> Column:
    """Parse an email address, excluding the top-level domain."""
    return _read_characters(F.regexp_replace(value, r"\.[^.]++$", ""))


def _luhn_remainder(digits: Column) -> Column:
    def weighted(digit: Column, reverse_index: Column) -> Column:
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return F.when(reverse_index % 2 == 1, doubled).otherwise(digit)

    return (
        F.aggregate(
            F.transform(F.reverse(digits), weighted), F.lit(0), lambda a, b: a + b
        )
        % 10
    )


def _luhn_group_size(digits: Column) -> Column:
    """Return the size of the digit groups whose Luhn checksums are preserved.

    Sixteen-digit cards use groups of four. An adjacent number then forms a valid card with part of
    a pseudonym only if it did with the original, so restoration detects the same card.
    """
    return F.when(F.size(digits) == 16, 4).otherwise(F.size(digits))


def _read_card(value: Column) -> Column:
    """Parse a card number, keeping the first (network) digit fixed and zeroing the check digits."""

    def to_symbols(digits: Column) -> Column:
        def to_symbol(digit: Column, i: Column) -> Column:
            cases = F.when(
                (i + 1) % _luhn_group_size(digits) == 0, _symbol(F.lit(0), 0, 1)
            )
            return cases.when(i == 0, _symbol(digit, digit, 1)).otherwise(
                _symbol(digit, 0, 10)
            )

        return F.transform(digits, to_symbol)

    return let(_numbers(value), to_symbols)


def _write_card(value: Column, numbers: Column) -> Column:
    size = _luhn_group_size(numbers)

    def to_digit(number: Column, i: Column) -> Column:
        old, new = (
            F.slice(digits, i + 2 - size, size) for digits in (_numbers(value), numbers)
        )
        check_digit = F.pmod(_luhn_remainder(old) - _luhn_remainder(new), F.lit(10))
        return F.when((i + 1) % size == 0, check_digit).otherwise(number)

    return fill(value, r"\d", F.transform(numbers, to_digit))


def _iban_check_digits(country: Column, account: Column) -> Column:
    def append_mod97(acc: Column, number: Column) -> Column:
        return (acc * F.when(number < 10, 10).otherwise(100) + number) % 97

    numbers = _read_characters(F.concat(account, country, F.lit("00")))["number"]
    return F.format_string("%02d", 98 - F.aggregate(numbers, F.lit(0), append_mod97))


def _iban_account(value: Column) -> Column:
    return F.substr(value, F.lit(5))


def _with_iban_account(value: Column, account: Column) -> Column:
    country = F.substring(value, 1, 2)
    return F.concat(country, _iban_check_digits(country, account), account)


def _write_iban(value: Column, numbers: Column) -> Column:
    account = _write_characters(_iban_account(value), numbers)
    return let(account, lambda new_account: _with_iban_account(value, new_account))


def _read_american_phone(value: Column) -> Column:
    """Parse the ten national digits.

    A replacement area code or exchange starts with 0 or 1 only if the original did.
    """

    def to_symbol(digit: Column, i: Column) -> Column:
        leading = F.when(digit < 2, _symbol(digit, 0, 2)).otherwise(
            _symbol(digit, 2, 8)
        )
        return F.when(i.isin(0, 3), leading).otherwise(_symbol(digit, 0, 10))

    return F.transform(F.slice(_numbers(value), -10, 10), to_symbol)


def _read_other_phone(value: Column) -> Column:
    """Parse all digits except the first two, which identify the country or region."""
    digits = _numbers(value)
    return _digit_symbols(F.slice(digits, 3, F.size(digits)))


def _write_last_digits(value: Column, numbers: Column) -> Column:
    digits = _numbers(value)
    prefix = F.slice(digits, 1, F.size(digits) - F.size(numbers))
    return fill(value, r"\d", F.concat(prefix, numbers))


def _read_ssn(value: Column) -> Column:
    """Parse the area, group and serial. All are nonzero; the area is below 900 and never 666."""
    area, group, serial = (_numbers(value, r"\d+")[i] for i in range(3))
    return F.array(
        F.when(area < 666, _symbol(area, 1, 665)).otherwise(_symbol(area, 667, 233)),
        _symbol(group, 1, 99),
        _symbol(serial, 1, 9999),
    )


def _read_ipv4(value: Column) -> Column:
    """Parse the octets, restricting each to values with the same number of digits."""

    def to_symbol(octet: Column) -> Column:
        return (
            F.when(octet < 10, _symbol(octet, 0, 10))
            .when(octet < 100, _symbol(octet, 10, 90))
            .otherwise(_symbol(octet, 100, 156))
        )

    return F.transform(_numbers(value, r"\d+"), to_symbol)


def _date_format(pattern: str, order: str) -> PiiFormat:
    """Build a date format with the given field ``order``, such as ``"dmy"``."""
    num_spans, days_per_span = _DAY_FACTORS

    def parse_date(value: Column) -> Column:
        fields = F.split(value, r"\D")
        return F.concat_ws(
            "-", *(fields[order.index(part)] for part in "ymd")
        ).try_cast("date")

    def read(value: Column) -> Column:
        day_offset = F.date_diff(parse_date(value), F.lit(_FIRST_DAY))
        return F.array(
            _symbol(F.floor(day_offset / days_per_span), 0, num_spans),
            _symbol(day_offset % days_per_span, 0, days_per_span),
        )

    def write(value: Column, numbers: Column) -> Column:
        date = F.date_add(F.lit(_FIRST_DAY), numbers[0] * days_per_span + numbers[1])
        fields = F.split(date.cast("string"), "-")
        return fill(
            value, r"\d+", F.array(*(fields["ymd".index(part)] for part in order))
        )

    return PiiFormat(
        "date", pattern, read, write, lambda value: parse_date(value).isNotNull()
    )


def _is_ambiguous_date(value: Column) -> Column:
    first, second, year = (_numbers(value, r"\d+")[i] for i in range(3))
    candidates = (
        F.concat_ws("-", year, *fields) for fields in ((first, second), (second, first))
    )
    return F.coalesce(
        *(candidate.try_cast("date") for candidate in candidates)
    ).isNotNull()


def _read_ambiguous_date(value: Column) -> Column:
    """Parse a date with day and month in either order, preserving each field's width and role.

    Not every month has a 29th, 30th or 31st, so only the year can change for those dates, and 29
    February is restricted to leap years. The year is encoded as a step count and a step size.
    """
    first, second, year = (_numbers(value, r"\d+")[i] for i in range(3))
    max_field = F.greatest(first, second)

    def to_symbol(field: Column) -> Column:
        return (
            F.when(max_field > 28, _symbol(field, field, 1))
            .when(field < 10, _symbol(field, 1, 9))
            .when(field < 13, _symbol(field, 10, 3))
            .otherwise(_symbol(field, 13, 16))
        )

    leap_years = F.array(_symbol(year / 4, 1904 // 4, 49), _symbol(F.lit(4), 4, 1))
    all_years = F.array(_symbol(year, 1900, 200), _symbol(F.lit(1), 1, 1))
    is_leap_day = (max_field == 29) & (F.least(first, second) == 2)
    year_symbols = F.when(is_leap_day, leap_years).otherwise(all_years)
    return F.concat(F.transform(F.array(first, second), to_symbol), year_symbols)


def _write_ambiguous_date(value: Column, numbers: Column) -> Column:
    def zero_pad(original: Column, number: Column) -> Column:
        return F.lpad(number.cast("string"), F.length(original), "0")

    fields = F.array(numbers[0], numbers[1], numbers[2] * numbers[3])
    return fill(value, r"\d+", F.zip_with(F.split(value, r"\D"), fields, zero_pad))


def _read_written_date(value: Column) -> Column:
    """Parse the day and year using the ambiguous-date ranges, leaving the month name fixed."""
    day, year = (_numbers(value, r"\d+")[i] for i in range(2))
    month = F.when(value.rlike(_FEBRUARY), 2).otherwise(1)
    symbols = _read_ambiguous_date(F.concat_ws(".", day, month, year))
    return F.filter(symbols, lambda _, i: i != 1)


def _write_written_date(value: Column, numbers: Column) -> Column:
    day = numbers[0]
    width = F.length(F.regexp_substr(value, F.lit(r"\d+")))
    year = (numbers[1] * numbers[2]).cast("string")
    fields = F.array(F.lpad(day.cast("string"), width, "0"), year)
    irregular_suffix = F.when(
        ~day.between(11, 13), F.get(F.lit(["st", "nd", "rd"]), day % 10 - 1)
    )
    suffix = F.coalesce(irregular_suffix, F.lit("th"))
    return F.regexp_replace(fill(value, r"\d+", fields), F.lit(_ORDINAL), suffix)


def _is_written_date(value: Column) -> Column:
    """Validate February dates only, as the leap day restricts the possible replacement years."""
    day, year = (_numbers(value, r"\d+")[i] for i in range(2))
    february_date = F.concat_ws("-", year, F.lit(2), day).try_cast("date")
    return ~value.rlike(_FEBRUARY) | february_date.isNotNull()


# When valid matches overlap, the earlier format takes precedence, then the leftmost match.
FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d._%+-]++@(?:[\p{L}\d-]++\.){1,16}[A-Za-z]{2,}+",
        _read_email,
        _write_characters,
        opening=r"(?<![\p{L}\d._%+-])",
    ),
    PiiFormat(
        "iban",
        _with_boundaries(_iban_pattern()),
        lambda value: _read_characters(_iban_account(value)),
        _write_iban,
        lambda value: value == _with_iban_account(value, _iban_account(value)),
    ),
    PiiFormat(
        "card",
        # Skip matches that follow a country dialling code or start at a year preceding a card number.
        _with_boundaries(
            r"(?=[2-6])(?<!\+|\+\d{1,3} )(?!20\d\d(?: \d{4}){4})"
            r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _read_card,
        _write_card,
        lambda value: _luhn_remainder(_numbers(value)) == 0,
    ),
    PiiFormat(
        "phone",
        _with_boundaries(_international_pattern()),
        _read_other_phone,
        _write_last_digits,
    ),
    PiiFormat(
        "phone",
        _with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
        ),
        _read_american_phone,
        _write_last_digits,
    ),
    # German, French and British national phone number formats.
    PiiFormat(
        "phone",
        _with_boundaries(
            r"0[1-9](?:\d{1,3}[ /-]\d{6,8}|(?:[ .]\d\d){4}|\d\d? \d{3,4} \d{4})"
        ),
        _read_other_phone,
        _write_last_digits,
    ),
    PiiFormat(
        "ssn",
        _with_boundaries(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        _read_ssn,
        lambda _, numbers: F.format_string(
            "%03d-%02d-%04d", numbers[0], numbers[1], numbers[2]
        ),
    ),
    PiiFormat(
        "ipv4",
        _with_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _read_ipv4,
        lambda value, numbers: fill(value, r"\d+", numbers),
    ),
    _date_format(
        rf"(?<![\w.-]){_YEAR}(?:-\d\d-|/\d\d/)\d\d(?:(?=T\d)|(?!\w|[.-]\d))", "ymd"
    ),
    _date_format(_with_boundaries(rf"\d\d\.\d\d\.{_YEAR}"), "dmy"),
    _date_format(_with_boundaries(rf"\d\d/\d\d/{_YEAR}"), "mdy"),
    # Fallback for numeric dates not handled above, such as 5.1.1987, 25/12/1987 and 12-25-1987.
    PiiFormat(
        "loose_date",
        _with_boundaries(rf"\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-){_YEAR}"),
        _read_ambiguous_date,
        _write_ambiguous_date,
        _is_ambiguous_date,
    ),
    PiiFormat(
        "written_date",
        _with_boundaries(
            rf"(?:{_DAY}\.? (?:de |of )?{_MONTH}|{_MONTH} {_DAY})(?:,| de)? {_YEAR}"
        ),
        _read_written_date,
        _write_written_date,
        _is_written_date,
    ),
)
