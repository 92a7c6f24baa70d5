"""Regex-based PII detection for email addresses, IPv4 addresses, card numbers and international phone numbers.

Each detector takes the leftmost non-overlapping matches and drops those that fail validation, without retrying their
substrings. Matching runs in linear time, even on very long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterator

_LOCAL_PART_CHARS = f"{string.ascii_letters}{string.digits}._%+-".encode()
_EMAIL_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start at the first digit of a run, so the lookbehind rejects the other digits immediately.
_IPV4_PATTERN = re.compile(rb"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(rb"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
# Maps each digit d to the digit sum of 2 * d.
_LUHN_DOUBLING_TABLE = bytes.maketrans(b"0123456789", b"0246813579")


def _extract_digits(match: re.Match) -> bytes:
    return match[0].translate(None, b"+ ().-")


def _passes_luhn(digits: bytes) -> bool:
    return (
        sum(
            digit - ord("0")
            for digit in digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)
        )
        % 10
        == 0
    )


def _find_emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each ``@domain`` and extending left, without overlapping the previous address."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end()


def _find_ip_addresses(text: bytes) -> Iterator[tuple[int, int]]:
    for match in _IPV4_PATTERN.finditer(text):
        if all(
            len(octet.lstrip(b"0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match[0].split(b".")
        ):
            yield match.span()


def _find_card_numbers(text: bytes) -> Iterator[tuple[int, int]]:
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(digits := _extract_digits(match)) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: bytes) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 8 <= len(_extract_digits(match)) <= 15
    )


# Maps each PII type to a function that yields the (start, end) byte offsets of its matches in a text.
PII_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
