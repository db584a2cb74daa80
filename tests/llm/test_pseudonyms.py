"""Test that pseudonyms are valid, consistent, unique and reversible. All PII and keys here are synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from quadra.llm.feistel import FeistelCipher
from quadra.llm.pseudonyms import pseudonymize
from quadra.llm.queries import PSEUDONYM_SECRET_CONF, pseudonymized_documents
from quadra.schema import InputError
from quadra.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    make_document_row,
)
from tests.support import assert_same_rows, get_executed_plan, settings

KEY = "made-up key"
PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+12025550143",
        "+44 20 7946 0958",
        "+49 (30) 901820",
    ],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "ip_address": ["192.0.2.1", "10.20.255.100"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "date": [
        "2020-02-29",
        "29.02.2020",
        "02/29/2020",
        "29 February 2020",
        "February 29, 2020",
        "1900-01-01",
    ],
    "email": [
        "ann.lee+7@mail.example.com",
        "Ann.LEE+7@mail.example.com",
        "joão_иван@example.org",
    ],
}
PII_NEAR_MISSES = (
    "4111111111111112 000-12-3456 666-12-3456 256.1.1.1 1.2.3.4.5 v1.2.3.4 2021-02-29 1850-01-01 13/13/2020 "
    "DE00370400440532013000 a4111111111111111 3.4111111111111111 @handle a@b version 2.0. 1234 12:30"
)


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def docs(spark):
    values = [value for samples in PII_SAMPLES.values() for value in samples]
    rows = [
        make_document_row(doc_id, f"{value}, é ({value})!! {value}.")
        for doc_id, value in enumerate(values)
    ]
    long_text = f"{generate_text(0, 20_000)} 192.0.2.1 {'1' * 20_000} 2020-02-29T10:00"
    return create_documents_df(
        spark,
        [
            *rows,
            make_document_row(100, PII_NEAR_MISSES),
            make_document_row(101, long_text),
            *EDGE_CASE_ROWS,
        ],
    )


@pytest.fixture(scope="module")
def hidden(docs):
    return pseudonymize(docs, KEY).checkpoint()


@pytest.fixture(scope="module")
def pseudonyms(hidden) -> dict[str, list[str]]:
    rows = iter(hidden.filter("doc_id BETWEEN 0 AND 99").orderBy("doc_id").collect())
    pseudonyms_by_type = {pii_type: [] for pii_type in PII_SAMPLES}
    for pii_type, values in PII_SAMPLES.items():
        for value, document in zip(values, rows):
            pseudonym = document.pseudonyms[0].value
            assert (
                document.pseudonyms == [(pii_type, pseudonym)] * 3
                and document.text == f"{pseudonym}, é ({pseudonym})!! {pseudonym}."
            )
            assert pseudonym != value and (
                shape(pseudonym) == shape(value) or "February" in value
            )
            pseudonyms_by_type[pii_type].append(pseudonym)
    return pseudonyms_by_type


def test_pseudonyms_pass_format_validation(pseudonyms):
    for card in map(digits, pseudonyms["card"]):
        assert (
            sum(
                sum(divmod(int(digit) * (1 + index % 2), 10))
                for index, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    for iban in pseudonyms["iban"]:
        assert (
            int(
                "".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", ""))
            )
            % 97
            == 1
        )
    assert all(
        re.match(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)", ssn)
        for ssn in pseudonyms["ssn"]
    )
    assert all(
        str(IPv4Address(address)) == address for address in pseudonyms["ip_address"]
    )
    assert 1900 <= date.fromisoformat(pseudonyms["date"][-1]).year <= 2099


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1
    assert len({digits(number)[-10:] for number in pseudonyms["phone"][:3]}) == 1
    for pii_type in ("card", "iban", "email"):
        assert (
            len({value.replace(" ", "").lower() for value in pseudonyms[pii_type][:2]})
            == 1
        )


def test_non_pii_text_and_other_columns_are_unchanged(docs, hidden):
    no_pii_filter = "doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 99 AND doc_id != 101"
    assert_same_rows(
        hidden.filter(no_pii_filter).drop("pseudonyms"),
        docs.filter(no_pii_filter).drop("pseudonyms"),
    )
    assert all(
        document.pseudonyms == [] for document in hidden.filter(no_pii_filter).collect()
    )
    assert [
        pii_type for pii_type, _ in hidden.filter("doc_id = 101").first().pseudonyms
    ] == ["ip_address", "date"]


def test_only_correct_key_restores_original_text(docs, hidden):
    assert_same_rows(
        pseudonymize(hidden, KEY, restore=True).drop("pseudonyms"),
        docs.drop("pseudonyms"),
    )
    assert (
        PII_SAMPLES["card"][0]
        not in pseudonymize(hidden, "another", restore=True)
        .filter("doc_id = 0")
        .first()
        .text
    )


@pytest.mark.parametrize("radices", [[7, 5, 1], [10, 10, 10], [2, 26, 3]])
def test_feistel_cipher_permutes_entire_domain(spark, radices):
    high, middle, low = radices
    digits_col = F.expr(
        f"array(id DIV {middle * low}, id DIV {low} % {middle}, id % {low})"
    )
    pairs_df = spark.range(high * middle * low).select(
        digits_col, FeistelCipher(KEY).permute(digits_col, F.lit(radices), F.lit("t"))
    )
    plaintexts, ciphertexts = map(list, zip(*pairs_df.collect()))
    assert sorted(ciphertexts) == plaintexts != ciphertexts


def test_pseudonymizes_sample_documents_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    with settings(spark, {PSEUDONYM_SECRET_CONF: KEY}):
        pseudonymized_df = pseudonymized_documents(spark, sample_dir)
    assert not any(
        term in get_executed_plan(pseudonymized_df)
        for term in ("Python", "Arrow", "Exchange", KEY)
    )
    original_df = load_table(spark, sample_dir, "documents")
    before, after = (
        "\n".join(document.text for document in df.collect())
        for df in (original_df, pseudonymized_df)
    )
    pii_pattern = (
        r"(?<!\S)[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    )
    assert re.search(pii_pattern, before) and not set(
        re.findall(pii_pattern, before)
    ) & set(re.findall(pii_pattern, after))
    assert_same_rows(
        pseudonymize(pseudonymized_df, KEY, restore=True).drop("pseudonyms"),
        original_df,
    )


def test_accepts_empty_input_and_rejects_empty_key(spark):
    assert pseudonymize(create_documents_df(spark, []), KEY).collect() == []
    with pytest.raises(InputError, match="key"):
        pseudonymize(create_documents_df(spark, []), "")
