"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotbook.llm.feistel import FeistelCipher, let

# Dates are permuted among the 17 * 4297 days of the years 1900 to 2099.
MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]

_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_LONG_MONTH = "(?:January|February|March|April|June|July|August|September|October|November|December)"
# Spark date formats and their regexes, in priority order. Slashes put the month before the day; dots, the reverse.
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.\d{4}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, \d{{4}}",
    "MMMM d, yyyy": rf"{_LONG_MONTH} \d\d?, \d{{4}}",
}

# Each character of an email local part stays in its alphabet: digits, or one case of Latin, accented, Greek or Cyrillic.
_ALPHABETS = [
    "".join(filter(str.isalnum, map(chr, range(ord(first), ord(last) + 1))))
    for first, last in ("09", "az", "AZ", "ßÿ", "ÀÞ", "αω", "ΑΩ", "ая", "АЯ")
]


@dataclass(frozen=True)
class PiiFormat:
    """A Java regex ``pattern`` for candidates and a ``pseudonym`` function that returns null for invalid ones."""

    pattern: str
    pseudonym: Callable[[FeistelCipher, Column], Column]


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<long>")


def _replace_digits(text: Column, digits: Column) -> Column:
    """Replace the digits in ``text`` with ``digits``, preserving all other characters."""
    parts = F.zip_with(
        F.split(text, r"\d"),
        digits,
        lambda separator, digit: F.concat_ws("", separator, digit),
    )
    return F.array_join(parts, "")


def _permute_decimal(cipher: FeistelCipher, domain: str, digits: Column) -> Column:
    return cipher.permute(domain, digits, F.array_repeat(F.lit(10), F.size(digits)))


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    total = F.aggregate(
        F.transform(F.reverse(payload), weight_digit),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return F.pmod(-total, F.lit(10))


def _pseudonymize_card(cipher: FeistelCipher, text: Column) -> Column:
    """Pseudonymize a Luhn-valid card number, keeping the leading industry digit and recomputing the check digit."""

    def replace(digits: Column) -> Column:
        length = F.size(digits)
        payload = F.concat(
            F.slice(digits, 1, 1),
            _permute_decimal(cipher, "card", F.slice(digits, 2, length - 2)),
        )
        new_digits = let(
            payload, lambda values: F.array_append(values, _luhn_check_digit(values))
        )
        return F.when(
            _luhn_check_digit(F.slice(digits, 1, length - 1)) == digits[length - 1],
            _replace_digits(text, new_digits),
        )

    return let(_extract_numbers(text), replace)


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two ISO 13616 check digits: letters map to 10 to 35, and the full number must equal 1 modulo 97."""
    symbols = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
    )
    values = F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.format_string("%02d", 98 - remainder)


def _pseudonymize_iban(cipher: FeistelCipher, text: Column) -> Column:
    """Pseudonymize a checksum-valid IBAN: keep letters, permute account digits and recompute the check digits."""
    country = F.substring(text, 1, 2)
    check_digits = F.substring(text, 3, 2)
    account = F.substr(text, F.lit(5))
    permuted = _replace_digits(
        account, _permute_decimal(cipher, "iban", _extract_numbers(account))
    )
    pseudonym = let(
        permuted,
        lambda new_account: F.concat(
            country, _iban_check_digits(country, new_account), new_account
        ),
    )
    return F.when(_iban_check_digits(country, account) == check_digits, pseudonym)


def _pseudonymize_ssn(cipher: FeistelCipher, text: Column) -> Column:
    """Pseudonymize a valid US Social Security number: area 1 to 899 except 666, with a nonzero group and serial."""

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + F.when(parts[0] < 665, 1).otherwise(2),
            parts[1] + 1,
            parts[2] + 1,
        )

    def replace(parts: Column) -> Column:
        area, group, serial = parts[0], parts[1], parts[2]
        digits = F.array(
            area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1
        )
        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        return F.when(
            is_valid,
            let(cipher.permute("ssn", digits, F.lit([898, 99, 9999])), format_ssn),
        )

    return let(_extract_numbers(text, r"\d+"), replace)


def _pseudonymize_phone(cipher: FeistelCipher, text: Column) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits, keeping the country code if it is 1 or delimited."""

    def replace(country: Column) -> Column:
        national = F.substr(text, F.length(country) + 1)
        return F.concat(
            country,
            _replace_digits(
                national, _permute_decimal(cipher, "phone", _extract_numbers(national))
            ),
        )

    country_code = F.regexp_extract(text, r"^\+(?:1|\d{1,3}(?=\D)|\d)", 0)
    return F.when(
        F.size(_extract_numbers(text)).between(8, 15), let(country_code, replace)
    )


def _pseudonymize_ipv4(cipher: FeistelCipher, text: Column) -> Column:
    """Pseudonymize a valid IPv4 address (octets up to 255, no leading zeros), preserving each octet's width."""

    def select_by_width(octets: Column, *values: int) -> Column:
        return F.transform(
            octets,
            lambda octet: F.lit(list(values))[F.length(octet.cast("string")) - 1],
        )

    def replace(octets: Column) -> Column:
        lower_bounds = select_by_width(octets, 0, 10, 100)
        digits = F.zip_with(octets, lower_bounds, lambda octet, low: octet - low)
        permuted = cipher.permute("ipv4", digits, select_by_width(octets, 10, 90, 156))
        new_octets = F.zip_with(
            permuted, lower_bounds, lambda digit, low: (digit + low).cast("string")
        )
        return F.when(
            (F.array_max(octets) <= 255) & ~text.rlike(r"\b0\d"),
            F.array_join(new_octets, "."),
        )

    return let(_extract_numbers(text, r"\d+"), replace)


def _pseudonymize_date(cipher: FeistelCipher, text: Column) -> Column:
    """Pseudonymize a valid date from 1900 to 2099, preserving its format."""
    high_radix, low_radix = _DAY_RADICES

    def parse_date(layout: str, pattern: str) -> Column:
        day = F.datediff(F.try_to_date(text, layout), F.lit(MIN_DATE))
        is_valid = text.rlike(f"^{pattern}$") & day.between(
            0, high_radix * low_radix - 1
        )
        return F.when(
            is_valid, F.struct(day.alias("day"), F.lit(layout).alias("layout"))
        )

    def format_date(layout: Column, day: Column) -> Column:
        return F.coalesce(
            *[F.when(layout == fmt, F.date_format(day, fmt)) for fmt in DATE_LAYOUTS]
        )

    def replace(parsed: Column) -> Column:
        permuted = cipher.permute(
            "date",
            F.array(F.floor(parsed["day"] / low_radix), parsed["day"] % low_radix),
            F.lit(_DAY_RADICES),
        )
        day = let(
            permuted,
            lambda digits: F.date_add(
                F.lit(MIN_DATE), (digits[0] * low_radix + digits[1]).cast("int")
            ),
        )
        return F.when(
            parsed.isNotNull(),
            let(day, lambda new_date: format_date(parsed["layout"], new_date)),
        )

    return let(
        F.coalesce(*[parse_date(*item) for item in DATE_LAYOUTS.items()]), replace
    )


def _pseudonymize_email(cipher: FeistelCipher, text: Column) -> Column:
    """Permute each character of the local part within its alphabet, keeping the domain and other characters."""

    def get_alphabet(char: Column) -> Column:
        return F.coalesce(
            *[
                F.when(F.contains(F.lit(alphabet), char), alphabet)
                for alphabet in _ALPHABETS
            ],
            char,
        )

    def replace(local_part: Column) -> Column:
        alphabets = F.transform(local_part, get_alphabet)
        digits = F.zip_with(
            local_part, alphabets, lambda char, alphabet: F.position(char, alphabet) - 1
        )
        permuted = cipher.permute(
            "email", digits, F.transform(alphabets, lambda alphabet: F.length(alphabet))
        )
        new_chars = F.zip_with(
            alphabets,
            permuted,
            lambda alphabet, digit: F.substring(alphabet, digit.cast("int") + 1, 1),
        )
        return F.concat(
            F.array_join(new_chars, ""), F.lit("@"), F.substring_index(text, "@", -1)
        )

    return let(_split_characters(F.substring_index(text, "@", 1)), replace)


# Keyed by PII kind. If two patterns match at the same position, the first one listed takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{1,4}){2,7})",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        r"[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 \d{3} \d{3} \d{4}"
        r"|\+[1-9]\d{7,14}|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?[ .-]\d(?:[ .-]?\d){5,11}",
        _pseudonymize_phone,
    ),
    "ipv4": PiiFormat(r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    "date": PiiFormat("|".join(DATE_LAYOUTS.values()), _pseudonymize_date),
}
