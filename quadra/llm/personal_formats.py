"""PII formats: the regex, validation and format-preserving pseudonymization for each kind of personal data."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadra.llm.feistel import FeistelCipher, let

# Dates are permuted within the years 1900 to 2099. The number of days in that range is the product of these radices.
BASE_DATE = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# A valid SSN has an area from 1 to 899 (excluding this one), a group from 1 to 99 and a serial from 1 to 9999.
INVALID_SSN_AREA = 666
SSN_RADICES = (898, 99, 9999)

# The minimum value and the number of values for IPv4 octets with one, two and three digits.
OCTET_MINIMUMS = (0, 10, 100)
OCTET_RADICES = (10, 90, 156)
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Java regexes test non-ASCII character class members one by one, so accented Latin, Greek and Cyrillic share one range.
ALPHANUMERIC_CHARS = f"{string.ascii_letters}{string.digits}À-џ"
LOCAL_PART_CHAR_PATTERN = f"[{ALPHANUMERIC_CHARS}._%+-]"
DOMAIN_PATTERN = rf"(?:[{ALPHANUMERIC_CHARS}-]{{1,63}}\.){{1,16}}[A-Za-z]{{2,24}}"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``rewrite`` returns the pseudonym for a full match of ``pattern``, or null if it fails validation."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving only the top-level domain."""
    scrambled_prefix = cipher.scramble(
        F.regexp_replace(value, r"[^.]*$", ""), F.lit("email")
    )
    return F.concat(scrambled_prefix, F.substring_index(value, ".", -1))


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number, preserving the start of the country code so that it stays in the same region."""
    region_pattern = r"^\+(?:1|\d\d?)"
    scrambled_number = cipher.scramble(
        F.regexp_replace(value, region_pattern, ""), F.lit("phone")
    )
    return F.concat(F.regexp_extract(value, region_pattern, 0), scrambled_number)


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def is_luhn_valid(number: Column) -> Column:
        return F.call_function("luhn_check", F.translate(number, " -", ""))

    def append_check_digit(payload: Column) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(0), F.lit(9)),
            lambda check_digit: F.concat(payload, check_digit),
        )
        return F.get(F.filter(candidates, is_luhn_valid), 0)

    scrambled_middle = cipher.scramble(
        F.substr(value, F.lit(2), F.length(value) - 2), F.lit("card")
    )
    return F.when(
        is_luhn_valid(value),
        let(F.concat(F.substring(value, 1, 1), scrambled_middle), append_check_digit),
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the two check digits."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def update_mod97(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    def build_iban(bban: Column) -> Column:
        characters = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit(r"\w"), 0
        )
        return F.format_string(
            "%s%02d%s",
            country,
            98 - F.aggregate(characters, F.lit(0), update_mod97),
            bban,
        )

    return F.when(
        build_iban(account) == value,
        let(cipher.scramble(account, F.lit("iban")), build_iban),
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    digits = F.array(
        area - 1 - (area > INVALID_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= INVALID_SSN_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = (
        area.between(1, 899) & (area != INVALID_SSN_AREA) & (group > 0) & (serial > 0)
    )
    return F.when(
        is_valid,
        let(cipher.permute(digits, F.lit(list(SSN_RADICES)), F.lit("ssn")), format_ssn),
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    minimums = F.transform(
        octets, lambda octet: F.element_at(F.lit(list(OCTET_MINIMUMS)), F.length(octet))
    )
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit(list(OCTET_RADICES)), F.length(octet))
    )
    digits = F.zip_with(
        octets, minimums, lambda octet, minimum: octet.cast("int") - minimum
    )
    permuted = let(
        radices,
        lambda bound_radices: cipher.permute(
            digits, bound_radices, F.lit("ip_address")
        ),
    )
    return F.array_join(
        F.zip_with(
            permuted, minimums, lambda digit, minimum: (digit + minimum).cast("string")
        ),
        ".",
    )


def _build_date_format(formats_by_regex: dict[str, str]) -> PiiFormat:
    """Build the date format from a map of regex to Spark datetime format. A date maps to the same day in every format."""
    high_radix, low_radix = DAY_RADICES

    def pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
        date_format = F.coalesce(
            *[
                F.when(value.rlike(regex), fmt)
                for regex, fmt in formats_by_regex.items()
            ]
        )
        day_offset = F.datediff(
            F.call_function("try_to_date", value, date_format), F.lit(BASE_DATE)
        )
        permuted = cipher.permute(
            F.array(F.floor(day_offset / low_radix), day_offset % low_radix),
            F.lit([high_radix, low_radix]),
            F.lit("date"),
        )
        new_date = F.date_add(
            F.lit(BASE_DATE),
            let(
                permuted, lambda digits: (digits[0] * low_radix + digits[1]).cast("int")
            ),
        )
        return F.when(
            day_offset.between(0, high_radix * low_radix - 1),
            F.call_function("date_format", new_date, date_format),
        )

    return PiiFormat("date", "|".join(formats_by_regex), pseudonymize_date)


EMAIL_FORMAT = PiiFormat(
    "email",
    f"(?<!{LOCAL_PART_CHAR_PATTERN}){LOCAL_PART_CHAR_PATTERN}++@{DOMAIN_PATTERN}",
    _pseudonymize_email,
)


def build_number_formats(day_first: bool) -> list[PiiFormat]:
    """Return the number and date formats in match order. ``day_first`` disambiguates dates such as ``01/02/2020``."""
    north_american_phone = (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
    )
    international_phone = r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"
    date_formats = {
        r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
        r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
        r"\d\d/\d\d/\d{4}": "dd/MM/yyyy" if day_first else "MM/dd/yyyy",
        rf"[1-9]\d? {MONTH_PATTERN} \d{{4}}": "d MMMM yyyy",
        rf"{MONTH_PATTERN} [1-9]\d?, \d{{4}}": "MMMM d, yyyy",
    }
    return [
        PiiFormat(
            "card",
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
            _pseudonymize_card,
        ),
        PiiFormat(
            "phone",
            f"{north_american_phone}|{international_phone}",
            _pseudonymize_phone,
        ),
        PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
        PiiFormat(
            "ip_address",
            rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}",
            _pseudonymize_ip_address,
        ),
        PiiFormat(
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d[A-Z\d]{3}){1,6}(?: \d{1,3})?)",
            _pseudonymize_iban,
        ),
        _build_date_format(date_formats),
    ]
