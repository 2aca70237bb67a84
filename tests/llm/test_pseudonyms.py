"""Tests for format-preserving pseudonymization. All numbers, addresses and keys are synthetic test data."""

import re
from datetime import datetime
from ipaddress import ip_address

import pytest
from pyspark.sql import functions as F

from lotbook.llm import jobs
from lotbook.llm.feistel import FeistelCipher
from lotbook.llm.pseudonyms import pseudonymize, restore
from lotbook.llm.repetition import evaluate_repetition
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text

KEY = "made-up key"
PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "ssn": ["001-01-0001", "665-45-6789", "667-45-6789", "899-99-9999"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555-0143",
        "+12025550143",
        "+44 20 7946 0958",
    ],
    "ipv4": ["192.0.2.17", "203.0.113.255", "10.20.30.40"],
    "date": [
        "2020-02-29",
        "02/29/2020",
        "29.02.2020",
        "2020/02/29",
        "1900-01-01",
        "2099-12-31",
    ],
    "email": [
        "Jo.Doe+news42@mail.example.org",
        "4111111111111111@example.com",
        "aimée.07@example.com",
        "Ян@x.test",
    ],
}
NON_PII_VALUES = [
    "4111111111111112",
    "0.4111111111111111",
    "x4111111111111111",
    "41111111111111111111111",
    "DE88370400440532013000",
    "000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000",
    "256.1.1.1 1.2.3.4.5 01.2.3.4 version 2.0.",
    "2021-02-29 1899-12-31 2100-01-01 13/13/2020 0000-00-00 Feb 30, 2020",
    "+12 34 and 1234567 at @example.com",
]


def passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(text: str) -> list:
    return [
        (char.isascii(), char.isdigit(), char.isupper()) if char.isalnum() else char
        for char in text
    ]


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    cases = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    docs_df = create_documents_df(
        spark,
        [
            (i, f"{value}, é ({value}). $1\\ {value}")
            for i, (_, value) in enumerate(cases)
        ],
    )
    pseudonymized_df = pseudonymize(docs_df, KEY)
    pseudonym_by_value = {}
    for row, (kind, value) in zip(
        sorted(pseudonymized_df.collect()), cases, strict=True
    ):
        pseudonym_by_value[value] = pseudonym = row.replaced[0].pseudonym
        assert (
            row.text == f"{pseudonym}, é ({pseudonym}). $1\\ {pseudonym}"
            and row.replaced == [(kind, pseudonym)] * 3
        )
    assert_rows(
        restore(pseudonymized_df, KEY).select("doc_id", "text"),
        docs_df.select("doc_id", "text"),
    )
    return pseudonym_by_value


def test_feistel_network_permutes_its_whole_domain(spark):
    digits = F.array(F.col("id") % 7, F.col("id") % 11, F.col("id") % 13)
    radices = F.lit([7, 11, 13])
    encrypted_col = FeistelCipher(KEY).permute("test", digits, radices)
    decrypted_col = FeistelCipher(KEY, True).permute("test", encrypted_col, radices)
    other_key_col = FeistelCipher("b").permute("test", digits, radices)
    original, encrypted, decrypted, other_key_encrypted = zip(
        *spark.range(1001)
        .select(digits, encrypted_col, decrypted_col, other_key_col)
        .collect(),
        strict=True,
    )
    assert sorted(encrypted) == sorted(original) and decrypted == original
    assert (
        sum(
            ciphertext in (plaintext, other_ciphertext)
            for ciphertext, plaintext, other_ciphertext in zip(
                encrypted, original, other_key_encrypted, strict=True
            )
        )
        < 10
    )


def test_pseudonyms_differ_from_input_preserve_format_and_are_valid(pseudonyms):
    assert all(
        pseudonym != value and shape(pseudonym) == shape(value)
        for value, pseudonym in pseudonyms.items()
    )
    pseudonyms_by_kind = {
        kind: [pseudonyms[value] for value in values]
        for kind, values in PII_VALUES.items()
    }
    assert all(map(passes_luhn, pseudonyms_by_kind["card"])) and all(
        map(ip_address, pseudonyms_by_kind["ipv4"])
    )
    for iban in pseudonyms_by_kind["iban"]:
        assert (
            int(
                "".join(
                    str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "
                )
            )
            % 97
            == 1
        )


def test_pseudonyms_are_consistent_across_formats(spark, pseudonyms):
    for kind, count in (("card", 2), ("iban", 2), ("phone", 4)):
        assert (
            len(
                {
                    re.sub(r"\D", "", pseudonyms[value])[-10:]
                    for value in PII_VALUES[kind][:count]
                }
            )
            == 1
        )
    pseudonymized_date = datetime.fromisoformat(pseudonyms["2020-02-29"])
    text = "02/29/2020 29.02.2020 2/29/2020 Feb 29, 2020; February 29, 2020; 2020-02-29T10:30"
    pseudonymized_text = (
        pseudonymize(create_documents_df(spark, [(1, text)]), KEY).first().text
    )
    assert pseudonymized_text == pseudonymized_date.strftime(
        "%m/%d/%Y %d.%m.%Y %-m/%-d/%Y %b %-d, %Y; %B %-d, %Y; %Y-%m-%dT10:30"
    )


def test_invalid_values_edge_cases_and_unselected_pii_kinds_are_unchanged(spark):
    docs_df = create_documents_df(spark, [*enumerate(NON_PII_VALUES), *EDGE_CASE_DOCS])
    assert_rows(pseudonymize(docs_df, KEY), docs_df.withColumn("replaced", F.array()))
    trailing_pii_df = create_documents_df(
        spark, [(1, f"{generate_text(1, 200_000)} 2020-02-29 192.0.2.17")]
    )
    assert [
        replacement.kind
        for replacement in pseudonymize(trailing_pii_df, KEY, ["ipv4"]).first().replaced
    ] == ["ipv4"]
    assert pseudonymize(create_documents_df(spark, []), KEY).collect() == []


def test_chains_with_downstream_operator_in_same_query_plan(spark):
    pseudonymized_df = pseudonymize(
        create_documents_df(spark, [(1, "from 192.0.2.17")]), KEY
    )
    assert_rows(
        evaluate_repetition(pseudonymized_df).select("n_words", "word_chars"), [(2, 14)]
    )


def test_job_replaces_all_sample_pii_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    docs_df = jobs.read_documents(spark, sample_dir)
    pseudonymized_df = jobs.pseudonymized_texts(spark, sample_dir)
    before, after = (
        dict(df.select("doc_id", "text").collect())
        for df in (docs_df, pseudonymized_df)
    )
    pii_pattern = re.compile(
        r"\b\d{16}\b|\S+@\S+|\+1 \(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b"
    )
    for doc_id, text in before.items():
        values = [
            value
            for value in pii_pattern.findall(text)
            if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in after[doc_id] for value in values) and (
            values or after[doc_id] == text
        )
    assert before != after
    assert_rows(
        restore(pseudonymized_df, jobs.DEMO_KEY).select("doc_id", "text"),
        before.items(),
    )
    pseudonymized_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
