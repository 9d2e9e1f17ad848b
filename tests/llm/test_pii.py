"""All numbers, dates and addresses in this module are synthetic test data."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    uses_python_udf,
)
from tillroll.llm import pii, queries
from tillroll.llm.feistel import FeistelCipher

KEY = "made-up test key"
PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
        "4222222222222",
    ],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
    ],
    "ssn": ["078-05-1120", "665-01-0001", "667-99-9999", "899-12-3456"],
    "ip_address": ["192.0.2.17", "10.200.30.255"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555-0143",
        "+12025550143",
        "+44 20 7946 0958",
    ],
    "email": [
        "ann.lee42@mail.example.com",
        "ANN.LEE42@MAIL.EXAMPLE.COM",
        "renée_x+tag-@example.org",
        "ann@bär.test",
    ],
    "date": [
        "2000-02-29",
        "29.02.2000",
        "02/29/2000",
        "29 February 2000",
        "February 29, 2000",
        "2099/12/31",
    ],
}
NON_PII_SAMPLES = (
    "4111111111111112 9111111111111111 GB83WEST12345698765432 000-12-3456 666-12-3456 123-00-4567 256.1.1.1 "
    "1.2.3.4.5 01.2.3.4 2001-02-29 1899-12-31 x4111111111111111 version 4.0, 12345 and a@b @ +12 é@example.com"
)


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def symbols(text):
    return re.sub("[^0-9A-Za-z]", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(d) * (1 + i % 2), 10))
            for i, d in enumerate(symbols(number)[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    """Pseudonymise each sample in a separate document and return the pseudonyms grouped by PII kind."""
    cases = [(kind, value) for kind, values in PII_SAMPLES.items() for value in values]
    result_df = pii.pseudonymise(
        make_documents_df(
            spark, [(i, f"See {value}.") for i, (_, value) in enumerate(cases)]
        ),
        KEY,
    )
    actual = result_df.withColumn(
        "restored", pii.depseudonymise(col("text"), KEY)
    ).collect()
    assert [(row.kinds, row.n_replaced, row.restored) for row in actual] == [
        ([k], 1, f"See {v}.") for k, v in cases
    ]
    return {
        kind: [row.text[4:-1] for row in actual if row.kinds == [kind]]
        for kind in PII_SAMPLES
    }


def test_pseudonyms_change_values_and_preserve_format(pseudonyms):
    for kind, values in PII_SAMPLES.items():
        for value, pseudonym in zip(values, pseudonyms[kind], strict=True):
            assert pseudonym != value
            assert shape(pseudonym) == shape(value) or "February" in value


def test_pseudonyms_are_valid(pseudonyms):
    assert all(map(passes_luhn, pseudonyms["card"]))
    for iban in map(symbols, pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert not any(
        re.search("^(000|666|9)|-00-|0000$", ssn) for ssn in pseudonyms["ssn"]
    )
    assert all(
        int(octet) < 256
        for address in pseudonyms["ip_address"]
        for octet in address.split(".")
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert len({symbols(card) for card in pseudonyms["card"][:3]}) == 1
    assert len({symbols(iban) for iban in pseudonyms["iban"][:2]}) == 1
    assert len({symbols(phone)[-10:] for phone in pseudonyms["phone"][:4]}) == 1
    assert pseudonyms["email"][0] == pseudonyms["email"][1].lower()
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d %B %Y", "%B %d, %Y"]
    (parsed_date,) = {
        datetime.strptime(*args).date()
        for args in zip(pseudonyms["date"], date_formats)
    }
    assert date(1900, 1, 1) <= parsed_date <= date(2099, 12, 31)


def test_feistel_cipher_is_a_permutation_that_depends_on_key_and_tweak(spark):
    digits = expr("array(id % 3, id div 3 % 10, id div 30)")
    radices = lit([3, 10, 7])
    key_tweak_pairs = [(KEY, "a"), (KEY, "b"), ("another", "a")]
    encrypted = [
        FeistelCipher(key).permute(digits, radices, lit(tweak))
        for key, tweak in key_tweak_pairs
    ]
    decrypted = FeistelCipher(KEY, inverse=True).permute(
        encrypted[0], radices, lit("a")
    )
    original, restored, *permutations = zip(
        *rows(spark.range(210).select(digits, decrypted, *encrypted))
    )
    assert restored == original
    assert all(sorted(permutation) == sorted(original) for permutation in permutations)
    assert len({str(order) for order in (original, *permutations)}) == 4


def test_handles_edge_case_rows_and_invalid_candidates(spark, pseudonyms):
    long_text = generate_text(1, 100_000) + "a" * 100_000 + " " + "7" * 100_000
    adjacent_pii = "+1 (202) 555-0143 192.0.2.17 4111111111111111\n2000-02-29T10:00"
    records = [
        (1, None),
        (2, ""),
        (None, NON_PII_SAMPLES),
        (3, adjacent_pii),
        (3, adjacent_pii),
        (4, f"{long_text} 192.0.2.17"),
    ]
    result_df = pii.pseudonymise(make_documents_df(spark, records), KEY)
    phone, ip_address, card, date_str = (
        pseudonyms[kind][0] for kind in ("phone", "ip_address", "card", "date")
    )
    assert rows(result_df.drop("kinds")) == [
        (1, None, 0),
        (2, "", 0),
        (None, NON_PII_SAMPLES, 0),
        *[(3, f"{phone} {ip_address} {card}\n{date_str}T10:00", 4)] * 2,
        (4, f"{long_text} {ip_address}", 1),
    ]
    assert not uses_python_udf(result_df)
    assert "Exchange" not in get_physical_plan(result_df)


def test_adjacent_tokens_do_not_prevent_detection(spark, pseudonyms):
    card = PII_SAMPLES["card"][1]
    other_card = PII_SAMPLES["card"][3]
    templates = [
        "in 2024 {0} was used",
        "AB12 {0}",
        "{0} 123",
        "2024 5001 {0} {0} 0042",
        "{0} {1}",
        "{0} " * 40,
    ]
    ibans = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"]
    texts = [template.format(card, other_card) for template in templates] + [
        f"{card} 2099/12/31"
    ]
    texts += [iban + suffix for iban in ibans for suffix in ("", " EUR", " 1000 euros")]
    actual = pii.pseudonymise(
        make_documents_df(spark, list(enumerate(texts))),
        KEY,
        kinds=["card", "iban", "date"],
    ).collect()

    new_card = pseudonyms["card"][1]
    new_other_card = pseudonyms["card"][3]
    expected = [
        (template.format(new_card, new_other_card), ["card"] * template.count("{"))
        for template in templates
    ]
    expected += [(f"{new_card} {pseudonyms['date'][-1]}", ["card", "date"])]
    new_ibans = [row.text for row in actual[len(expected) :: 3]]
    expected += [
        (iban + suffix, ["iban"])
        for iban in new_ibans
        for suffix in ("", " EUR", " 1000 euros")
    ]
    assert [(row.text, row.kinds) for row in actual] == expected
    assert not set(new_ibans) & set(ibans)


def test_short_date_formats_map_to_the_same_date(spark, pseudonyms):
    date_formats = {
        "2/29/2000": "%m/%d/%Y",
        "29/2/2000": "%d/%m/%Y",
        "29.2.2000": "%d.%m.%Y",
    }
    date_formats |= {"29 Feb 2000": "%d %b %Y", "Feb 29, 2000": "%b %d, %Y"}
    actual = pii.pseudonymise(
        make_documents_df(spark, list(enumerate(date_formats))), KEY, kinds=["date"]
    ).collect()
    parsed_dates = {
        datetime.strptime(row.text, fmt).date()
        for row, fmt in zip(actual, date_formats.values())
    }
    assert parsed_dates == {date.fromisoformat(pseudonyms["date"][0])}


def test_replaces_only_selected_kinds(spark):
    docs_df = make_documents_df(spark, [(1, "ann@example.com 192.0.2.17 25/12/1990")])
    assert pii.pseudonymise(
        docs_df, KEY, kinds=["ip_address", "date"]
    ).first().kinds == ["ip_address", "date"]


def test_empty_table(spark):
    assert (
        rows(pii.pseudonymise(make_documents_df(spark, []), KEY, kinds=["email"])) == []
    )


def test_generated_documents_round_trip(spark, small_data):
    result_df = queries.pseudonymised_documents(spark, small_data, KEY)
    actual = result_df.select(
        "doc_id", "text", "n_replaced", pii.depseudonymise(col("text"), KEY)
    ).collect()
    originals = dict(
        rows(
            queries.read_table(spark, small_data, "documents").select("doc_id", "text")
        )
    )
    assert any(n_replaced for _, _, n_replaced, _ in actual)
    assert all(
        restored == originals[doc_id] and (text != restored) == (n > 0)
        for doc_id, text, n, restored in actual
    )
