"""Pseudonyms. Every number, date and address here is made up for the test or a published example."""

import ipaddress
import random
import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpora import (
    create_documents_df,
    rows_with_invalid_ids,
    with_conflicting_columns,
)
from tests.odd_tables import create_df
from tillwind.llm.pseudonyms import feistel, pseudonymise, depseudonymise

SECRET = "made up for the test"

FORMAT_VARIANTS = [
    ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    ["+1 (202) 555-0143", "202-555-0143", "+12025550143"],
    ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    ["ada.7@example.com", "ADA.7@EXAMPLE.COM"],
]
EMBEDDED_VALUE_CASES = [
    ("born {}T08:30:00Z", "1984-03-07"),
    ("since 2021 {}", "4111 1111 1111 1111"),
    ("{} 2029", "2223 0031 2200 3222"),
    ("{} 250 EUR", "BE68 5390 0754 7034"),
    ("{} BANK", "AT61 1904 3002 3457 3201"),
    ("{} 2023", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("in room 12 {}, at noon", "May 1, 1900"),
    ("({})", "31 December 2099"),
]
INVALID_VALUES_TEXT = "4111111111111112 256.1.1.1 1.2.3.4.5 01.2.3.4 2023-02-29 1899-12-31 13/13/2000 666-12-3456 123-00-4567 "
INVALID_VALUES_TEXT += "GB83WEST12345698765432 x4111111111111111 v2.0 12345 @home a@b February 30, 2020 0 May 2020 1 May 0000"


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(iban):
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


VALIDATORS = {
    "card": passes_luhn,
    "iban": lambda value: iban_remainder(value) == 1,
    "ip": ipaddress.IPv4Address,
    "date": lambda value: 1900 <= date.fromisoformat(value).year <= 2099,
    "ssn": lambda value: re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value
    ),
    "phone": lambda value: value.startswith("+1 ("),
    "email": lambda value: value.endswith("@example.org"),
}


def generate_valid_values(rng):
    def random_digits(count):
        return "".join(rng.choices("0123456789", k=count))

    card = "4" + random_digits(rng.choice([11, 14, 17]))
    account = random_digits(18)
    return {
        "card": next(
            card + check_digit
            for check_digit in "0123456789"
            if passes_luhn(card + check_digit)
        ),
        "iban": f"DE{98 - iban_remainder('DE00' + account):02d}{account}",
        "ip": str(ipaddress.IPv4Address(rng.getrandbits(32))),
        "date": str(
            date(1900, 1, 1) + timedelta(rng.choice([0, 73048, rng.randrange(73049)]))
        ),
        "ssn": f"{rng.choice([1, 665, 667, 899]):03d}-{rng.randint(1, 99):02d}-{rng.randint(1, 9999):04d}",
        "phone": f"+1 ({random_digits(3)}) 555-{random_digits(4)}",
        "email": f"Zoé.{random_digits(2)}_{''.join(rng.choices('azAZ', k=4))}@example.org",
    }


def format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def test_feistel_is_a_key_dependent_permutation(spark):
    domain = [list(digits) for digits in product(range(3), range(10), range(7))]
    digits = F.col("digits")
    radices = F.lit([3, 10, 7])
    permuted = feistel(digits, radices, "one")
    actual = rows(
        create_df(spark, [(value,) for value in domain], "digits array<int>").select(
            digits,
            permuted,
            feistel(digits, radices, "other"),
            feistel(permuted, radices, "one", inverse=True),
        )
    )
    assert sorted(row[1] for row in actual) == domain
    assert sum(row[1] in (row[0], row[2]) for row in actual) < 10
    assert all(row[3] == row[0] for row in actual)


def test_pseudonyms_are_valid_and_reversible_with_secret(spark):
    rng = random.Random(7)
    people = [generate_valid_values(rng) for _ in range(100)]
    texts = [
        (1000 + i, "Write to " + ", or ".join(person.values()) + ".")
        for i, person in enumerate(people)
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [*texts, *rows_with_invalid_ids(), (2000, " ".join([texts[0][1]] * 300))],
        )
    )
    pseudonymised = pseudonymise(docs, SECRET)
    actual = rows(
        pseudonymised.filter("doc_id BETWEEN 1000 AND 1999").select(
            "doc_id", "text", "pseudonyms"
        )
    )
    for person, (_, original), (_, text, pseudonyms) in zip(
        people, texts, actual, strict=True
    ):
        assert format_mask(text) == format_mask(original)
        assert [entry["kind"] for entry in pseudonyms] == list(person)
        assert all(
            entry["value"] in text and VALIDATORS[entry["kind"]](entry["value"])
            for entry in pseudonyms
        )
        assert not any(value in text for value in person.values())
    assert rows(depseudonymise(pseudonymised, SECRET).select("doc_id", "text")) == rows(
        docs.select("doc_id", "text")
    )


def test_pseudonyms_are_consistent_across_formats_and_invalid_values_are_unchanged(
    spark,
):
    dates = [
        "2024-02-29",
        "02/29/2024",
        "29.02.2024",
        "February 29, 2024",
        "29 February 2024",
    ]
    originals = [
        *[variant for variants in FORMAT_VARIANTS for variant in variants],
        *dates,
        INVALID_VALUES_TEXT,
    ]
    pseudonymised = pseudonymise(
        create_documents_df(spark, list(enumerate(originals))), SECRET
    )
    replacements = {
        originals[doc_id]: text
        for doc_id, text in rows(pseudonymised.select("doc_id", "text"))
    }
    for variants in FORMAT_VARIANTS:
        assert (
            len(
                {
                    re.sub(r"\W|example.com", "", replacements[variant].lower())[-10:]
                    for variant in variants
                }
            )
            == 1
        )
        assert replacements[variants[0]] != variants[0]
    new_date = date.fromisoformat(replacements[dates[0]])
    date_formats = [
        "%m/%d/%Y",
        "%d.%m.%Y",
        f"%B {new_date.day}, %Y",
        f"{new_date.day} %B %Y",
    ]
    assert [replacements[variant] for variant in dates[1:]] == list(
        map(new_date.strftime, date_formats)
    )
    assert replacements[INVALID_VALUES_TEXT] == INVALID_VALUES_TEXT


def test_detects_values_regardless_of_surrounding_text(spark):
    docs = create_documents_df(
        spark,
        [
            (i, template.format(value))
            for i, (template, value) in enumerate(EMBEDDED_VALUE_CASES)
        ],
    )
    pseudonymised = pseudonymise(docs, SECRET)
    actual = rows(pseudonymised.select("doc_id", "text", "pseudonyms.value"))
    for (template, value), (_, text, pseudonyms) in zip(
        EMBEDDED_VALUE_CASES, actual, strict=True
    ):
        assert (
            len(pseudonyms) == 1
            and text == template.format(*pseudonyms)
            and value not in text
        )
    assert rows(depseudonymise(pseudonymised, SECRET)) == rows(docs)


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(create_documents_df(spark, []), "")
