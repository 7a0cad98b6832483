"""Test that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

import datetime
import hashlib
import ipaddress
import random
import re

import pytest

from larder.llm.pseudonyms import pseudonymize, restore
from larder.llm.queries import SECRET_SETTING, feistel_pseudonyms
from tests.llm.corpus import (
    collect_by_doc_id,
    create_df_from_texts,
    get_physical_plan,
    generate_prose,
    read_corpus,
)
from tests.support import rows

SECRET = "made up for the test"

VALID_PII = {
    "Ann.Lee_7@mail.example.org": "email",
    "ann.lee_7@MAIL.example.org": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82WEST12345698765432": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "ES91 2100 0418 4502 0005 1332": "iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "iban",
    "+49 30 12345678": "phone",
    "+33 1 23 45 67 89": "phone",
    "030 12345678": "phone",
    "01 23 45 67 89": "phone",
    "415-555-2671": "phone",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "+1 (139) 555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "772-10-0001": "ssn",
    "192.0.2.33": "ipv4",
    "2024-02-29": "date",
    "2024/02/29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "1900-01-01": "date",
    "2099-12-31": "date",
    "5.1.1987": "loose_date",
    "1/05/1987": "loose_date",
    "25/12/1987": "loose_date",
    "12-31-1987": "loose_date",
    "29/02/2024": "loose_date",
    "5 January 1987": "written_date",
    "Feb. 29, 2024": "written_date",
    "15. März 1987": "written_date",
    "31 de enero de 1987": "written_date",
}
INVALID_PII = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-05-1120",
    "192.0.2.256",
    "1.192.0.2.33",
    "2023-02-29",
    "31.04.2024",
    "29.2.1900",
    "13/13/1987",
    "0-5-1987",
    "29 February 2023",
    "id4111111111111111",
    "CC BY-NC 4.0",
    "someone@localhost",
]


def collect_texts(docs) -> list:
    return [text for _, text in rows(docs, "doc_id", "text")]


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> str:
    return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


@pytest.fixture(scope="module")
def replaced(spark):
    """Map each value to its pseudonym and detected PII kinds when embedded in a sentence."""
    values = [*VALID_PII, *INVALID_PII]
    docs = create_df_from_texts(spark, (f"See ({value})." for value in values))
    results = collect_by_doc_id(pseudonymize(docs, SECRET, kinds_column="kinds"))
    assert all(
        row.text.startswith("See (") and row.text.endswith(").")
        for row in results.values()
    )
    return {
        value: (results[i].text[5:-2], results[i].kinds)
        for i, value in enumerate(values)
    }


def test_replaces_valid_values_preserving_format_and_ignores_invalid_values(replaced):
    for value, kind in VALID_PII.items():
        pseudonym, kinds = replaced[value]
        assert (pseudonym != value, shape(pseudonym), kinds) == (
            True,
            shape(value),
            [kind],
        )
    assert [replaced[value] for value in INVALID_PII] == [
        (value, []) for value in INVALID_PII
    ]


def test_pseudonyms_pass_validation_for_their_pii_kind(replaced):
    for value, kind in VALID_PII.items():
        pseudonym, _ = replaced[value]
        if kind == "card":
            indexed_digits = enumerate(map(int, reversed(digits(pseudonym))))
            assert (
                sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in indexed_digits) % 10
                == 0
            )
            assert pseudonym[0] == value[0]
        if kind == "iban":
            rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
        if kind == "email":
            assert pseudonym.endswith(".org") and "example" not in pseudonym
    ipaddress.IPv4Address(replaced["192.0.2.33"][0])


def test_pseudonyms_are_consistent_across_formats(replaced):
    mapping = {value: pseudonym for value, (pseudonym, _) in replaced.items()}
    assert (
        mapping["Ann.Lee_7@mail.example.org"].lower()
        == mapping["ann.lee_7@MAIL.example.org"].lower()
    )
    assert digits(mapping["4111 1111 1111 1111"]) == mapping["4111111111111111"]
    assert digits(mapping["+1 (212) 555-0147"]) == "1" + digits(mapping["212.555.0147"])
    day = datetime.date.fromisoformat(mapping["2024-02-29"])
    assert (mapping["29.02.2024"], mapping["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_pseudonyms_are_independent_of_surrounding_text(spark, replaced):
    rng = random.Random(0)

    def random_token() -> str:
        numbers = [
            rng.randint(*bounds) for bounds in ((2, 999), (1900, 2099), (10**4, 10**9))
        ]
        return str(rng.choice([*numbers, *numbers, "EUR", "BBVA", "IBAN", "times"]))

    templates = [
        f"{random_token()} {{}} {random_token()} {random_token()}" for _ in range(25)
    ]
    templates += [
        "in 2024 {} was used",
        "IBAN {} 100 EUR",
        "{} 12 times",
        "NL00 ABNA {}",
    ]
    cases = [(template, value) for template in templates for value in VALID_PII]
    cases += [
        ("电话{}是。", value) for value, kind in VALID_PII.items() if kind != "email"
    ]
    # Synthetic prefixes that fail the Luhn check when combined with the card's first three groups.
    cases += [(f"5{digit}00 {{}} 0", "4111 1111 1111 1111") for digit in "012346789"]
    originals = [template.format(value) for template, value in cases]
    pseudonymized = collect_texts(
        pseudonymize(create_df_from_texts(spark, originals), SECRET)
    )
    assert pseudonymized == [
        template.format(replaced[value][0]) for template, value in cases
    ]
    assert (
        collect_texts(restore(create_df_from_texts(spark, pseudonymized), SECRET))
        == originals
    )


def test_replaces_first_of_two_overlapping_card_numbers(spark):
    originals = ["5500 4111 1111 1111", "5500 4111 1111 1111 1111"]
    single, overlapping = pseudonymized = collect_texts(
        pseudonymize(create_df_from_texts(spark, originals), SECRET)
    )
    assert single != originals[0] and overlapping == f"{single} 1111"
    assert (
        collect_texts(restore(create_df_from_texts(spark, pseudonymized), SECRET))
        == originals
    )


def test_written_dates_have_correct_ordinal_suffix(spark):
    suffixes = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
    days = [f"{day}{suffixes.get(day, 'th')}" for day in range(1, 32)]
    result_df = pseudonymize(
        create_df_from_texts(spark, (f"{day} of May 1987" for day in days)), SECRET
    )
    assert {text.split()[0] for text in collect_texts(result_df)} <= set(days)
    assert collect_texts(restore(result_df, SECRET)) == [
        f"{day} of May 1987" for day in days
    ]


def test_pseudonyms_match_reference_feistel_network(replaced):
    def digest(*parts: object) -> str:
        return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()

    def permute(kind: str, numbers: list[int], domains: list[range]) -> list[int]:
        for round_idx in range(10):
            round_hash = digest(
                SECRET, kind, round_idx, len(numbers), *numbers[1 - round_idx % 2 :: 2]
            )
            for i in range(round_idx % 2, len(numbers), 2):
                position = domains[i].index(numbers[i]) + int(
                    digest(round_hash, i)[:15], 16
                )
                numbers[i] = domains[i][position % len(domains[i])]
        return numbers

    subscriber = permute("phone", list(map(int, "3012345678")), [range(10)] * 10)
    assert digits(replaced["+49 30 12345678"][0]) == "49" + "".join(
        map(str, subscriber)
    )
    ssn = permute(
        "ssn", [78, 5, 1120], [range(1, 666), range(1, 100), range(1, 10_000)]
    )
    assert replaced["078-05-1120"][0] == "{:03d}-{:02d}-{:04d}".format(*ssn)
    epoch = datetime.date(1900, 1, 1)
    offset_parts = divmod((datetime.date(2024, 2, 29) - epoch).days, 4297)
    block, day = permute("date", list(offset_parts), [range(17), range(4297)])
    assert replaced["2024-02-29"][0] == str(
        epoch + datetime.timedelta(block * 4297 + day)
    )


def test_pseudonymization_permutes_entire_domain(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    docs = create_df_from_texts(
        spark, (" ".join(addresses[i : i + 1000]) for i in range(0, 10_000, 1000))
    )
    permuted = " ".join(collect_texts(pseudonymize(docs, SECRET))).split()
    assert sorted(permuted) == addresses
    assert sum(old == new for old, new in zip(addresses, permuted, strict=True)) < 10


def test_dates_stay_valid_distinct_and_reversible_across_formats(spark):
    days = [
        datetime.date(2024, 1, 1) + datetime.timedelta(offset) for offset in range(366)
    ]
    cases = [
        ("%d.%m.%Y", [f"{day.day}.{day.month}.{day.year}" for day in days]),
        ("%m-%d-%Y", [f"{day.month}-{day.day}-{day.year}" for day in days]),
        ("%d/%m/%Y", [f"{day:%d/%m/%Y}" for day in days if day.day > 12]),
        # Ambiguous slash-separated dates are parsed month first.
        ("%m/%d/%Y", [f"{day:%d/%m/%Y}" for day in days if day.day <= 12]),
    ]
    originals = [" ".join(values) for _, values in cases]
    pseudonymized = collect_texts(
        pseudonymize(create_df_from_texts(spark, originals), SECRET)
    )
    for (date_format, values), old, new in zip(
        cases, originals, pseudonymized, strict=True
    ):
        parsed = {
            datetime.datetime.strptime(value, date_format) for value in new.split()
        }
        assert (shape(new), len(parsed)) == (shape(old), len(values))
        assert sum(date.year == 2024 for date in parsed) < 15
    assert (
        collect_texts(restore(create_df_from_texts(spark, pseudonymized), SECRET))
        == originals
    )


def test_restore_requires_same_secret(spark):
    values = ", ".join([*VALID_PII, *INVALID_PII, "at 2024-02-29T10:00"])
    originals = [
        None,
        "",
        values,
        f"{generate_prose(1, 30_000)} {values}",
        "a" * 50_000 + "@",
        "7" * 50_000,
    ]
    pseudonymized = collect_texts(
        pseudonymize(create_df_from_texts(spark, originals), SECRET)
    )
    changed = [old != new for old, new in zip(originals, pseudonymized, strict=True)]
    assert changed == [False, False, True, True, False, False]
    assert (
        pseudonymized[3].endswith(pseudonymized[2])
        and "2024-02-29" not in pseudonymized[2]
    )
    assert (
        collect_texts(restore(create_df_from_texts(spark, pseudonymized), SECRET))
        == originals
    )
    assert (
        collect_texts(restore(create_df_from_texts(spark, pseudonymized), "another"))[2]
        != values
    )


def test_preserves_other_columns_and_duplicate_rows(unruly):
    assert rows(pseudonymize(unruly, SECRET)) == rows(unruly)
    with_kinds_df = pseudonymize(unruly, SECRET, kinds_column="kinds")
    assert with_kinds_df.columns == unruly.columns
    assert with_kinds_df.first().kinds == []


def test_rejects_empty_secret(unruly):
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(unruly, "")


def test_corpus_query_replaces_only_pii(spark, corpus_dir):
    spark.conf.set(SECRET_SETTING, SECRET)
    try:
        result_df = feistel_pseudonyms(spark, corpus_dir)
    finally:
        spark.conf.unset(SECRET_SETTING)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(result_df))
    actual = collect_by_doc_id(result_df)
    restored = collect_by_doc_id(restore(result_df, SECRET))
    originals = {row["doc_id"]: row["text"] for row in read_corpus(corpus_dir)}
    assert {doc_id: row.text for doc_id, row in restored.items()} == originals
    pii_regex = r"(?<!\S)[\w.]+@[\w.]+|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    for doc_id, text in originals.items():
        assert (actual[doc_id].text == text) == (actual[doc_id].n_replaced == 0)
        assert all(
            value not in actual[doc_id].text
            for value in re.findall(pii_regex, text or "")
        )
