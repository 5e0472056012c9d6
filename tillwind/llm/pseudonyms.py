"""Format-preserving pseudonymisation of PII: numeric identifiers, dates and email addresses.

A value that passes its format's validation is encoded as mixed-radix digits and permuted by a keyed Feistel network.
The pseudonym is therefore another valid value in the same format. Equal values get equal pseudonyms across documents
regardless of punctuation, distinct values never collide, and the mapping is reversible with the key. No lookup table
or shuffle is needed.

Pseudonyms keep values linkable by design; they do not provide anonymisation. The key is a literal in the query plan,
so plans and event logs need the same protection as the key.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwind.llm.corpus import pack_rows, unpack_rows
from tillwind.llm.expressions import let

FEISTEL_ROUNDS = 10

MONTHS = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

# Countries whose printed IBAN ends in a full group of four, keyed by length. Only the length shows where it ends.
FULL_GROUP_IBAN_COUNTRIES = {
    16: ["BE"],
    20: ["AT", "BA", "EE", "KZ", "LT", "LU", "MN", "XK"],
    24: ["AD", "CZ", "ES", "MD", "PK", "RO", "SA", "SE", "SK", "TN", "VG"],
    28: ["AL", "AZ", "BY", "CY", "DO", "GT", "HN", "HU", "LB", "NI", "PL", "SV"],
    32: ["LC"],
}

Permute = Callable[[Column, Column], Column]
"""Takes an array of digits and an array of their radices; returns the permuted value as digits in the same radices."""


@dataclass(frozen=True)
class PiiFormat:
    """The regex, validator and rewrite function for one PII format. Values must contain a digit or an @."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    rewrite: Callable[[Column, Permute], Column]


def feistel(digits: Column, radices: Column, key: str, inverse: bool = False) -> Column:
    """Permute a mixed-radix value. Rounds alternate between even and odd positions, adding a keyed hash of the rest."""
    rounds = list(range(FEISTEL_ROUNDS))

    def apply_round(bases: Column, state: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: i % 2 != round_idx % 2)
        digest = F.sha2(
            F.concat_ws(
                "|",
                F.lit(key),
                *[part.cast("string") for part in (round_idx, bases, fixed_half)],
            ),
            256,
        )

        def shift_digit(round_hash: Column, digit: Column, i: Column) -> Column:
            shift = F.when(
                i % 2 == round_idx % 2, F.pmod(F.xxhash64(round_hash, i), bases[i])
            ).otherwise(0)
            return F.pmod(digit - shift if inverse else digit + shift, bases[i]).cast(
                "int"
            )

        return let(
            digest,
            lambda round_hash: F.transform(
                state, lambda digit, i: shift_digit(round_hash, digit, i)
            ),
        )

    round_order = F.lit(rounds[::-1] if inverse else rounds)
    initial_state = digits.cast("array<int>")
    return let(
        radices,
        lambda bases: F.aggregate(
            round_order,
            initial_state,
            lambda state, round_idx: apply_round(bases, state, round_idx),
        ),
    )


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `value` with the corresponding element of `replacements`."""
    gaps = F.split(value, pattern)
    texts = replacements.cast("array<string>")
    return F.concat_ws(
        "", F.zip_with(gaps, texts, lambda gap, text: F.concat_ws("", gap, text))
    )


def _permute_decimal(digits: Column, permute: Permute) -> Column:
    return permute(digits, F.array_repeat(F.lit(10), F.size(digits)))


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        F.aggregate(
            F.transform(F.reverse(digits), weight_digit),
            F.lit(0),
            lambda total, term: total + term,
        )
        % 10
    )


def _rewrite_card(value: Column, permute: Permute) -> Column:
    """Permute a card number, preserving the first two digits (the card network) and recomputing the check digit."""
    digits = _extract_numbers(value)
    payload = F.concat(
        F.slice(digits, 1, 2),
        _permute_decimal(F.slice(digits, 3, F.size(digits) - 3), permute),
    )
    with_check_digit = let(
        payload,
        lambda body: F.array_append(
            body, (10 - _luhn_remainder(F.array_append(body, 0))) % 10
        ),
    )
    return _replace_matches(value, r"\d", with_check_digit)


def _iban_pattern() -> str:
    fixed_length_patterns = [
        rf"(?:{'|'.join(countries)})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
        for length, countries in FULL_GROUP_IBAN_COUNTRIES.items()
    ]
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
    )
    return (
        rf"(?=[A-Z][A-Z]\d)(?:{'|'.join([*fixed_length_patterns, fallback_pattern])})"
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    chars = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.format_string("%02d", 98 - remainder)


def _is_iban(value: Column) -> Column:
    return _iban_check_digits(
        value.substr(1, 2), F.substr(value, F.lit(5))
    ) == value.substr(3, 2)


def _rewrite_iban(value: Column, permute: Permute) -> Column:
    country = value.substr(1, 2)
    account = F.substr(value, F.lit(5))
    permuted = _replace_matches(
        account, r"\d", _permute_decimal(_extract_numbers(account), permute)
    )
    return let(
        permuted,
        lambda new_account: F.concat(
            country, _iban_check_digits(country, new_account), new_account
        ),
    )


def _rewrite_phone(value: Column, permute: Permute) -> Column:
    """Permute only the last ten digits, so a number maps consistently with or without its country code."""
    digits = _extract_numbers(value)
    prefix_length = F.greatest(F.size(digits) - 10, value.startswith("+").cast("int"))
    permuted = _permute_decimal(F.slice(digits, prefix_length + 1, 10), permute)
    return _replace_matches(
        value, r"\d", F.concat(F.slice(digits, 1, prefix_length), permuted)
    )


def _rewrite_social_security(value: Column, permute: Permute) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return let(
        permute(ranks, F.lit([898, 99, 9999])),
        lambda permuted: F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )


def _is_ip_address(value: Column) -> Column:
    return ~value.rlike(r"\b0\d") & (
        F.array_max(_extract_numbers(value, r"\d+")) <= 255
    )


def _rewrite_ip_address(value: Column, permute: Permute) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value, r"\d+")
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    permuted = permute(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices
    )
    return _replace_matches(
        value,
        r"\d+",
        F.zip_with(permuted, lower_bounds, lambda offset, low: offset + low),
    )


def _rewrite_mail_address(value: Column, permute: Permute) -> Column:
    """Permute the ASCII letters and digits of the local part, preserving character class, case and the domain."""
    local_part = F.substring_index(value, "@", 1)
    alnum_pattern = "[A-Za-z0-9]"
    codes = F.transform(
        F.regexp_extract_all(local_part, F.lit(alnum_pattern), 0),
        lambda char: F.ascii(char),
    )
    lower_bounds = F.transform(
        codes,
        lambda code: F.when(code >= ord("a"), ord("a"))
        .when(code >= ord("A"), ord("A"))
        .otherwise(ord("0")),
    )
    radices = F.transform(
        codes,
        lambda code: F.when(code >= ord("A"), len(string.ascii_lowercase)).otherwise(
            10
        ),
    )
    permuted = permute(
        F.zip_with(codes, lower_bounds, lambda code, low: code - low), radices
    )
    chars = F.zip_with(permuted, lower_bounds, lambda offset, low: F.char(offset + low))
    return F.concat(
        _replace_matches(local_part, alnum_pattern, chars),
        F.lit("@"),
        F.substring_index(value, "@", -1),
    )


def _date_format(
    pattern: str,
    to_iso: Callable[[Column], Column],
    format_date: Callable[[Column], Column],
) -> PiiFormat:
    """Build a date format covering the 17 * 4297 days from 1900 to 2099.

    `to_iso` converts a match to year-month-day, and `format_date` renders a date in the original format.
    """
    min_date = date(1900, 1, 1)
    high_radix = 17
    low_radix = 4297

    def to_day_offset(value: Column) -> Column:
        return F.datediff(to_iso(value).try_cast("date"), F.lit(min_date.isoformat()))

    def rewrite(value: Column, permute: Permute) -> Column:
        offset = to_day_offset(value)
        permuted = permute(
            F.array(F.floor(offset / low_radix), offset % low_radix),
            F.lit([high_radix, low_radix]),
        )
        return let(
            permuted,
            lambda digits: format_date(
                F.date_add(
                    F.lit(min_date.isoformat()), digits[0] * low_radix + digits[1]
                )
            ),
        )

    return PiiFormat(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, high_radix * low_radix - 1),
        rewrite,
    )


def _numeric_date(pattern: str, to_iso: str, from_iso: str) -> PiiFormat:
    """Build a numeric date format. `to_iso` and `from_iso` are regex replacements to and from year-month-day."""
    date_parts_pattern = r"(\d+)\D(\d+)\D(\d+)"
    return _date_format(
        pattern,
        lambda value: F.regexp_replace(value, date_parts_pattern, to_iso),
        lambda date_col: F.regexp_replace(
            date_col.cast("string"), date_parts_pattern, from_iso
        ),
    )


def _spelled_date(template: str) -> PiiFormat:
    """Build a date format with a month name. `template` must contain `{day}` and `{month}`, followed by `{year}`."""

    def to_iso(value: Column) -> Column:
        numbers = _extract_numbers(value, r"\d+")
        month_name = F.regexp_extract(value, "[A-Za-z]+", 0)
        return F.format_string(
            "%04d-%d-%d",
            numbers[1],
            F.array_position(F.lit(MONTHS), month_name),
            numbers[0],
        )

    def format_date(date_col: Column) -> Column:
        printf_format = template.format(year="%1$d", month="%2$s", day="%3$d")
        return F.format_string(
            printf_format,
            F.year(date_col),
            F.lit(MONTHS)[F.month(date_col) - 1],
            F.day(date_col),
        )

    return _date_format(
        template.format(year=r"\d{4}", month=f"(?:{'|'.join(MONTHS)})", day=r"\d\d?"),
        to_iso,
        format_date,
    )


FORMATS = [
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        lambda value: F.length(value) <= 254,
        _rewrite_mail_address,
    ),
    PiiFormat(
        "card",
        # If there are five groups and the first looks like a year, exclude it from the card number.
        r"\d{13,19}|(?!(?:19|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        lambda value: _luhn_remainder(_extract_numbers(value)) == 0,
        _rewrite_card,
    ),
    PiiFormat("iban", _iban_pattern(), _is_iban, _rewrite_iban),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}(?!\.\d)",
        lambda value: ~value.startswith("+0"),
        _rewrite_phone,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        _rewrite_social_security,
    ),
    PiiFormat(
        "ip",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _is_ip_address,
        _rewrite_ip_address,
    ),
    _numeric_date(r"\d{4}-\d\d-\d\d", "$1-$2-$3", "$1-$2-$3"),
    _numeric_date(r"\d\d/\d\d/\d{4}", "$3-$1-$2", "$2/$3/$1"),
    _numeric_date(r"\d\d\.\d\d\.\d{4}", "$3-$2-$1", "$3.$2.$1"),
    _spelled_date("{month} {day}, {year}"),
    _spelled_date("{day} {month} {year}"),
]


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace valid PII in `text`, and add a `pseudonyms` array with each replacement's `kind` and `value`, in order.

    Matches that fail validation, such as a card number with a wrong check digit, are left unchanged, as is the time
    part of a timestamp. Only dates with a month name can change length. Null text stays null, and rows are processed
    independently. Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    return _rewrite_pii(docs, secret, formats, inverse=False)


def depseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse `pseudonymise` using the same secret. Dates with a month name lose any leading zero in the day."""
    return _rewrite_pii(docs, secret, formats, inverse=True).drop("pseudonyms")


def _rewrite_pii(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not secret:
        raise ValueError("the secret must not be empty")
    patterns = "|".join(fmt.pattern for fmt in formats)
    pii_pattern = rf"(?<![A-Za-z\d])(?:{patterns})(?:(?![A-Za-z\d])|(?=T\d\d:\d\d))"

    def build_replacement(value: Column, fmt: PiiFormat) -> Column:
        key = hashlib.sha256(f"{fmt.kind}|{secret}".encode()).hexdigest()
        rewritten = fmt.rewrite(value, partial(feistel, key=key, inverse=inverse))
        result = F.struct(F.lit(fmt.kind).alias("kind"), rewritten.alias("value"))
        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), F.when(fmt.is_valid(value), result)
        )

    text = F.col("row.text")
    matches_col = F.col("found")
    replacements_col = F.col("replaced")
    matches = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(pii_pattern), 0)
    ).otherwise(F.array())
    replacements = F.transform(
        matches_col,
        lambda value: F.coalesce(*[build_replacement(value, fmt) for fmt in formats]),
    )
    values = F.zip_with(
        replacements_col, matches_col, lambda new, old: F.coalesce(new["value"], old)
    )
    return unpack_rows(
        pack_rows(docs)
        .withColumn("found", matches)
        .withColumn("replaced", replacements),
        text=F.when(F.size(matches_col) == 0, text).otherwise(
            _replace_matches(text, pii_pattern, values)
        ),
        pseudonyms=F.array_compact(replacements_col),
    )
