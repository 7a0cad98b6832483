"""Tests that CSV files read across multiple splits match the output of Python's CSV reader."""

import csv
import gzip
import io
import random

import pytest

from larder.errors import InputError
from larder.schemas import SALES
from larder.sources import csv_folder, csv_splits
from larder.sources.csv_splits import read_records
from tests.support import rows


@pytest.fixture
def small_splits(spark):
    """Return a session with 1,000-byte file splits and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def parse_with_python_csv(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def generate_random_csv(seed: int, num_records: int) -> str:
    """Generate CSV with multiline fields, escaped/stray quotes, blank lines and mixed newlines."""
    rng = random.Random(seed)

    def random_field() -> str:
        if rng.random() < 0.3:
            return rng.choice(["", "plain", '12" pizza', 'a""b', "back\\"])
        content = "".join(rng.choices('aЖ ,""\n\n\r\\😀', k=rng.randint(0, 9)))
        return '"{}"'.format(content.replace('"', '""'))

    line_endings = ["\n", "\n", "\r\n", "\n\n", "\r"]
    lines = (
        ",".join(random_field() for _ in range(rng.randint(1, 4)))
        for _ in range(num_records)
    )
    return "".join(line + rng.choice(line_endings) for line in lines)


def test_multiline_fields_across_split_boundaries_match_python_csv(
    small_splits, tmp_path
):
    # Both fields span several splits: one holds CSV-like text, the other has newline-free splits.
    embedded_csv = 'before,"{}",after\n'.format('1,""two"",3\n\n' * 400)
    long_lines = '"{}\n{}"\n'.format("x" * 3500, "y" * 2500)
    text = (
        generate_random_csv(1, 600)
        + embedded_csv
        + long_lines
        + generate_random_csv(2, 600)
        + 'no,"end\n"'
    )
    (tmp_path / "export.csv").write_bytes(f"\ufeff{text}".encode())
    records = rows(
        read_records(small_splits, str(tmp_path / "export.csv")), "place", "fields"
    )
    assert [fields for _, fields in records] == parse_with_python_csv(text)
    assert len({position.split for position, _ in records}) > 20


def test_quote_state_resets_for_each_plain_or_compressed_file(spark, tmp_path):
    texts = [generate_random_csv(seed, 40) for seed in range(3)]
    (tmp_path / "0.csv").write_bytes(texts[0].encode())
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(texts[1].encode()))
    (tmp_path / "2.csv").write_bytes(texts[2].encode())
    actual = [fields for *_, fields in rows(read_records(spark, str(tmp_path)))]
    assert actual == [
        record for text in texts for record in parse_with_python_csv(text)
    ]


def test_unterminated_quote_raises_input_error(small_splits, tmp_path):
    (tmp_path / "cut.csv").write_text('a,b\n1,"open\n' + "2,3\n" * 700)
    with pytest.raises(InputError, match="cut.csv ends inside a quoted field"):
        read_records(small_splits, str(tmp_path))


def test_only_lines_around_quoted_newlines_are_reassembled(
    spark, tmp_path, monkeypatch
):
    line_counts = []
    original_rejoined = csv_splits._rejoined

    def spy_rejoined(lines_df, fragments):
        line_counts.append(lines_df.count())
        return original_rejoined(lines_df, fragments)

    monkeypatch.setattr(csv_splits, "_rejoined", spy_rejoined)
    text = '1,"a, b"\n' + "2,c\n" * 25_000 + '3,"d\ne"\n' + '4,"f"\n' * 500
    (tmp_path / "export.csv").write_text(text)
    actual = [fields for *_, fields in rows(read_records(spark, str(tmp_path)))]
    assert actual == parse_with_python_csv(text)
    assert line_counts == [3]


def test_header_detection_does_not_rank_all_records(spark, tmp_path, monkeypatch):
    ranked_counts = []
    original_top_rows = csv_folder.top_rows

    def spy_top_rows(records_df, *args):
        ranked_counts.append(records_df.count())
        return original_top_rows(records_df, *args)

    monkeypatch.setattr(csv_folder, "top_rows", spy_top_rows)
    (tmp_path / "sales.csv").write_text("\nsku,quantity\n" + '"A",1\n' * 500)
    sales_df = csv_folder.read_csv_input(spark, str(tmp_path), SALES)
    assert (sales_df.columns, sales_df.count(), ranked_counts) == (
        ["sku", "quantity"],
        500,
        [1],
    )
