"""Regex-based PII detection with checksum and range validation."""

import re
import string
from collections.abc import Iterator

# A PII span: (kind, start, end), in code points with an exclusive end.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind does not affect the matches; it keeps the search linear on long runs of digits.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS_PATTERN = re.compile(r"[^0-9]+")


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return _NON_DIGITS_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card_number(text: str) -> bool:
    """Return whether `text` has 16 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone_number(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    """Scan outwards from each '@', since a regex starting with the local part would be tried at every letter."""
    prev_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            yield "email", start, domain.end()
            prev_end = domain.end()


def find_pattern_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, card numbers and international phone numbers, ordered by kind and then start.

    Within each kind, matches are leftmost and non-overlapping. A match that fails validation is dropped without
    retrying a shorter one.
    """
    detectors = (
        ("ip", _IP_PATTERN, _is_ipv4_address),
        ("card", _CARD_PATTERN, is_card_number),
        ("phone", _PHONE_PATTERN, _is_phone_number),
    )
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in detectors:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
