"""Tests that CSV parsing produces the same records regardless of chunk boundaries."""

import itertools
import random
from collections import Counter

import pytest

from ledgerlift.operators.csv_records import split_records
from ledgerlift.sources.backups import from_table
from ledgerlift.storage import stage
from tests.by_hand import csv_records
from tests.compare import to_multiset


def split(spark, texts, chunk_characters):
    files_df = spark.createDataFrame(
        [(1, file_id, text) for file_id, text in enumerate(texts)],
        "company_id long, file_id long, file_text string",
    )
    return to_multiset(
        split_records(from_table(files_df, chunk_characters).chunks, ["file_id"])
    )


def count_numbered_records(files):
    return Counter(
        (file_id, record_no, tuple(fields))
        for file_id, records in enumerate(files)
        for record_no, fields in enumerate(records)
    )


def test_parses_csv_dialect_edge_cases(spark):
    cases = {
        'a,"b,""c"""\r\n\r\n\n1,2,\n': [["a", 'b,"c"'], ["1", "2", ""]],
        '3/4" pipe,x"y\n"two\r\n\nlines",\\': [
            ['3/4" pipe', 'x"y'],
            ["two\r\n\nlines", "\\"],
        ],
        '""\n \nlone\rreturn': [[""], [" "], ["lone\rreturn"]],
        '\N{BYTE ORDER MARK}"a"\n': [["a"]],
        'a\n1\n"cut ""off""': [],
        "\n\n": [],
        None: [],
    }
    assert split(spark, cases, 1000) == count_numbered_records(cases.values())


@pytest.mark.parametrize("chunk_characters", [1, 9, 1000])
def test_matches_reference_parser_on_short_and_random_inputs(spark, chunk_characters):
    rng = random.Random(chunk_characters)
    texts = ["".join(chars) for chars in itertools.product('a,"\n\r', repeat=5)]
    tokens = ["a", "😀", ",", ",", '"', '""', ',"', '",', "\n", "\n", "\r\n"]
    texts += ["".join(rng.choices(tokens, k=40)) for _ in range(1000)]
    assert split(spark, texts, chunk_characters) == count_numbered_records(
        map(csv_records, texts)
    )


def test_parses_very_long_fields_and_records(spark):
    long_field = 'line 😀 with "quotes"\n' * 30_000
    text = 'a,b\n1,"' + long_field.replace('"', '""') + '"\n' + '"x",' * 50_000
    expected = count_numbered_records(
        [[["a", "b"], ["1", long_field], ["x"] * 50_000 + [""]]]
    )
    assert split(spark, [text], 100_000) == expected


def test_only_chunks_that_may_start_inside_quotes_are_scanned_twice(spark, monkeypatch):
    rescanned_chunks = Counter()

    def stage_spy(chunk_stats_df):
        rescanned_chunks.update(
            to_multiset(
                chunk_stats_df.filter("records_if_quoted IS NOT NULL").select("text")
            )
        )
        return stage(chunk_stats_df)

    monkeypatch.setattr("ledgerlift.operators.csv_records.stage", stage_spy)
    texts = ["a,b\n", '"c"\nd\n']
    assert split(spark, texts, 1) == count_numbered_records(
        [[["a", "b"]], [["c"], ["d"]]]
    )
    assert rescanned_chunks == {("d\n",): 1}
