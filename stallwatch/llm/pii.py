"""Format-preserving pseudonymisation of personally identifiable information (PII) in text.

A single regex finds candidates. Each is validated by checksum, range check or date parsing, then permuted among the
valid values of its format using a secret key. Equal values get equal pseudonyms across documents and runs, regardless
of spacing or case, which preserves referential integrity without a mapping table of the original values.
Everything runs as one column expression, so there is no shuffle and no text leaves the JVM.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    char,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_format,
    datediff,
    format_string,
    get,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from stallwatch.llm.expressions import bind_once, find_all_matches, replace_matches
from stallwatch.llm.feistel import bounded_field, permute

_DIGIT = "[0-9]"
_ALPHANUMERIC = "[A-Za-z0-9]"

_MIN_DATE = date(1900, 1, 1)
# The years 1900 to 2099 have 17 * 4297 days, so two fields cover them exactly.
_DAY_COUNT_FACTORS = (17, 4297)
# The first matching format is used, so ambiguous slash-separated dates are parsed month first.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Credential prefixes: a name followed by an assignment, or the prefix of a well-known key type.
_SECRET_NAME_PATTERN = r"""(?i:password|passwd|secret|token|(?:api|access)[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
_SECRET_PREFIX_PATTERN = rf"{_SECRET_NAME_PATTERN}|A[KS]IA|gh[opsur]_"


def _permute_characters(text: Column, key: Column) -> Column:
    """Map ASCII digits to digits and letters to letters of the same case, leaving other characters unchanged."""

    def to_field(character: Column) -> Column:
        code = F.ascii(lower(character))
        return when(
            code <= ord("9"), bounded_field(code, ord("0"), ord("9"))
        ).otherwise(bounded_field(code, ord("a"), ord("z")))

    def restore_case(code: Column, original: Column) -> Column:
        return char(code + F.ascii(original) - F.ascii(lower(original)))

    characters = find_all_matches(text, _ALPHANUMERIC)
    codes = permute(transform(characters, to_field), key)
    return replace_matches(
        text, _ALPHANUMERIC, zip_with(codes, characters, restore_case)
    )


def _permute_between(
    text: Column, prefix_pattern: str, suffix_pattern: str, key: Column
) -> Column:
    """Permute the characters between the matches of `prefix_pattern` and `suffix_pattern`."""
    prefix, middle, suffix = (
        regexp_extract(text, f"^({prefix_pattern})(.*?)({suffix_pattern})$", group)
        for group in (1, 2, 3)
    )
    return concat(
        prefix,
        bind_once(middle, lambda middle: _permute_characters(middle, key)),
        suffix,
    )


def _replace_digits(text: Column, fmt: str, numbers: Column) -> Column:
    """Replace the digits in `text` with those of `numbers`, rendered with the printf-style format `fmt`."""
    digits = bind_once(
        numbers,
        lambda numbers: format_string(
            fmt, *(numbers[i] for i in range(fmt.count("%")))
        ),
    )
    return replace_matches(text, _DIGIT, find_all_matches(digits, _DIGIT))


def _extract_number(text: Column, start: int, length: int) -> Column:
    return substring(regexp_replace(text, "[^0-9]", ""), start, length).cast("int")


def _luhn_remainder(number: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(reverse(find_all_matches(number, _DIGIT)), apply_luhn_weight)
    return aggregate(values, lit(0), lambda acc, value: acc + value) % 10


def _pseudonymise_card(value: Column, key: Column) -> Column:
    """Pseudonymise a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            ((10 - _luhn_remainder(concat(payload, lit("0")))) % 10).cast("string"),
        )

    payload = _permute_between(left(value, F.length(value) - 1), _DIGIT, "", key)
    return when(_luhn_remainder(value) == 0, bind_once(payload, append_check_digit))


def _iban_remainder(iban: Column) -> Column:
    characters = find_all_matches(
        concat(substr(iban, lit(5)), left(iban, lit(4))), _ALPHANUMERIC
    )
    values = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    return aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value > 9, 100).otherwise(10) + value) % 97,
    )


def _pseudonymise_iban(value: Column, key: Column) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    country = left(value, lit(2))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return format_string("%s%02d%s", country, check_digits, account)

    return when(
        _iban_remainder(value) == 1,
        bind_once(_permute_characters(substr(value, lit(5)), key), build_iban),
    )


def _pseudonymise_ssn(value: Column, key: Column) -> Column:
    """Pseudonymise an SSN within the valid ranges: no part is zero, and the area is not 666 or above 899."""
    area = _extract_number(value, 1, 3)
    group = _extract_number(value, 4, 2)
    serial = _extract_number(value, 6, 4)
    area_field = when(area < 666, bounded_field(area, 1, 665)).otherwise(
        bounded_field(area, 667, 899)
    )
    permuted = permute(
        array(area_field, bounded_field(group, 1, 99), bounded_field(serial, 1, 9999)),
        key,
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, _replace_digits(value, "%03d%02d%04d", permuted))


def _pseudonymise_north_american_phone(value: Column, key: Column) -> Column:
    """Pseudonymise a phone number, preserving the country code and the validity of the area code and exchange."""

    def to_field(code: Column) -> Column:
        return when(code >= 200, bounded_field(code, 200, 999)).otherwise(
            bounded_field(code, 0, 199)
        )

    country, national = (
        regexp_extract(value, "^(.*?)((?:[0-9][^0-9]*){10})$", group)
        for group in (1, 2)
    )
    area = _extract_number(value, -10, 3)
    exchange = _extract_number(value, -7, 3)
    line = _extract_number(value, -4, 4)
    permuted = permute(
        array(to_field(area), to_field(exchange), bounded_field(line, 0, 9999)), key
    )
    return concat(country, _replace_digits(national, "%03d%03d%04d", permuted))


def _pseudonymise_international_phone(value: Column, key: Column) -> Column:
    """Pseudonymise a phone number, preserving the first three digits, which include the country code."""
    return _permute_between(value, "(?:[^0-9]*[0-9]){3}", "", key)


def _pseudonymise_ip_address(value: Column, key: Column) -> Column:
    """Pseudonymise an IPv4 address, keeping each octet below 256 and preserving its digit count."""

    def to_field(octet: Column) -> Column:
        short_octet_field = when(octet < 10, bounded_field(octet, 0, 9)).when(
            octet < 100, bounded_field(octet, 10, 99)
        )
        return short_octet_field.otherwise(bounded_field(octet, 100, 255))

    octets = split(value, r"\.").cast("array<int>")
    permuted = permute(transform(octets, to_field), key)
    return when(
        array_max(octets) < 256, array_join(permuted.cast("array<string>"), ".")
    )


def _pseudonymise_date(value: Column, key: Column) -> Column:
    """Pseudonymise a date within the years 1900 to 2099, using the same mapping for every format."""
    num_blocks, block_size = _DAY_COUNT_FACTORS

    def format_date(permuted: Column, parsed_dates: Column) -> Column:
        new_date = date_add(
            lit(_MIN_DATE), (permuted[0] * block_size + permuted[1]).cast("int")
        )
        return coalesce(
            *(
                when(parsed_dates[i].isNotNull(), date_format(new_date, fmt))
                for i, fmt in enumerate(_DATE_FORMATS)
            )
        )

    def permute_date(parsed_dates: Column) -> Column:
        days = datediff(get(array_compact(parsed_dates), 0), lit(_MIN_DATE))
        permuted = permute(
            array(
                bounded_field(days / block_size, 0, num_blocks - 1),
                bounded_field(days % block_size, 0, block_size - 1),
            ),
            key,
        )
        return when(
            days.between(0, num_blocks * block_size - 1),
            bind_once(permuted, lambda permuted: format_date(permuted, parsed_dates)),
        )

    return bind_once(
        array(*(try_to_date(value, fmt) for fmt in _DATE_FORMATS)), permute_date
    )


def _pseudonymise_email(value: Column, key: Column) -> Column:
    """Pseudonymise all but the top-level domain, since the domain can be as identifying as the local part."""
    return _permute_between(value, "", r"\.[A-Za-z]+", key)


def _pseudonymise_secret(value: Column, key: Column) -> Column:
    """Pseudonymise a credential, preserving the name or prefix that identifies its type."""
    return _permute_between(value, _SECRET_PREFIX_PATTERN, "", key)


class PiiFormat(NamedTuple):
    """A PII type, its regex, and its keyed pseudonymisation function, which returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]


def _number(*patterns: str) -> str:
    """Build a regex matching any of the numeric `patterns`, except within a longer word, decimal number or version."""
    return rf"(?=[0-9+(])(?<![0-9]\.)(?:{'|'.join(patterns)})(?![A-Za-z0-9]|\.[0-9])"


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}+",
        _pseudonymise_email,
    ),
    PiiFormat(
        "secret",
        rf"{_SECRET_NAME_PATTERN}(?=[!#-&(-~]{{0,64}}[0-9])(?=[!#-&(-~]{{8}})[!#-&(-~]++"
        r"|A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])|gh[opsur]_[A-Za-z0-9]{36,}+",
        _pseudonymise_secret,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d[A-Z0-9]{0,2})?)(?![A-Za-z0-9])",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        _number(
            r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _pseudonymise_card,
    ),
    PiiFormat("ssn", _number(r"\d{3}-\d\d-\d{4}"), _pseudonymise_ssn),
    PiiFormat(
        "phone",
        _number(
            r"(?:\+?1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]?\d{4}",
            r"\+1(?:[ .-]?\d{3}){2}[ .-]?\d{4}",
            r"(?:1[.-])?\d{3}[.-]\d{3}[.-]\d{4}",
        ),
        _pseudonymise_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _number(r"\+[2-9](?:\)?[ -]?\(?\d){7,14}"),
        _pseudonymise_international_phone,
    ),
    PiiFormat(
        "ip",
        _number(r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})"),
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "date",
        _number(
            r"\d{4}[-/]\d\d[-/]\d\d",
            r"\d\d?[./]\d\d?[./]\d{4}",
            rf"\d\d? {_MONTH_PATTERN} \d{{4}}",
        )
        + rf"|\d{{4}}-\d\d-\d\d(?=T\d)|(?=[A-Z]){_MONTH_PATTERN} \d\d?, \d{{4}}(?![A-Za-z0-9])",
        _pseudonymise_date,
    ),
)

_PII_CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9])(?:{'|'.join(pii_format.pattern for pii_format in PII_FORMATS)})"
)


def pseudonymise_text(text: Column, secret: str) -> Column:
    """Return a struct of the pseudonymised `text` and its `replacements` (`kind`, `pseudonym`) in order of occurrence.

    Anyone with `secret` can reverse the pseudonyms. Its digest is equally sensitive and appears as a literal in the
    query plan, so keep event logs private or redact it with `spark.sql.redaction.string.regex=key:\\w+`.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    digest = hashlib.sha256(secret.encode()).hexdigest()

    def build_replacement(value: Column) -> Column:
        def try_format(pii_format: PiiFormat) -> Column:
            pseudonym = pii_format.pseudonym(
                value, lit(f"{pii_format.kind} key:{digest}")
            )
            replacement = struct(
                lit(pii_format.kind).alias("kind"), pseudonym.alias("pseudonym")
            )
            return when(value.rlike(f"^(?:{pii_format.pattern})$"), replacement)

        return coalesce(*map(try_format, PII_FORMATS))

    def apply_replacements(candidates: Column, replacements: Column) -> Column:
        new_values = zip_with(
            replacements,
            candidates,
            lambda replacement, original: coalesce(replacement["pseudonym"], original),
        )
        valid = F.filter(
            replacements, lambda replacement: replacement["pseudonym"].isNotNull()
        )
        new_text = when(
            size(valid) > 0, replace_matches(text, _PII_CANDIDATE_PATTERN, new_values)
        ).otherwise(text)
        return struct(new_text.alias("text"), valid.alias("replacements"))

    return bind_once(
        find_all_matches(coalesce(text, lit("")), _PII_CANDIDATE_PATTERN),
        lambda candidates: bind_once(
            transform(candidates, build_replacement),
            lambda replacements: apply_replacements(candidates, replacements),
        ),
    )


def pseudonymise_documents(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise PII in each document's `text` and add a `replacements` column (see `pseudonymise_text`).

    Covers email addresses, credentials, IBANs, card numbers, US social security numbers, phone numbers, IPv4
    addresses and dates. Candidates that fail validation are left unchanged. As with any permutation, a value
    maps to itself with probability 1/N, where N is the number of values in its format.

    Null and empty texts are returned unchanged, with no replacements. Texts of any length are scanned in full.
    Duplicate rows are preserved, empty input produces an empty result, and an existing `replacements` column is
    overwritten. All other columns pass through unchanged, regardless of their names or null values.
    """
    input_docs = docs.drop("replacements")
    result = input_docs.select(
        struct("*").alias("doc"), pseudonymise_text(col("text"), secret).alias("new")
    )
    merged = result.withColumn("doc", col("doc").withField("text", col("new.text")))
    return merged.select("doc.*", "new.replacements")
