"""Regex-based PII detection and validation for emails, IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "name", "secret")
PATTERN_KINDS = KINDS[:4]

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind anchors a match to the start of a digit run, so long runs are not rescanned.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
# Each digit's contribution to the Luhn checksum when doubled.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A code point range ``[start, end)`` containing PII of one of ``KINDS``."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int]:
        """Return the sort key: start offset, then kind."""
        return self.start, KINDS.index(self.kind)


def find_matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield ``(span, is_valid)`` for the leftmost non-overlapping matches of each kind.

    Card numbers with too few or too many digits, and phone numbers with too few, are skipped.
    """
    for start, end in _find_emails(text):
        yield Span("email", start, end), True
    if not any(digit in text for digit in string.digits):
        return
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
        yield Span("ip", *match.span()), all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
    for match in _CARD.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19:
            checksum = sum(map(int, digits[::-2])) + sum(
                _LUHN_DOUBLED_DIGITS[int(d)] for d in digits[-2::-2]
            )
            yield Span("card", *match.span()), checksum % 10 == 0
    for match in _PHONE.finditer(text):
        if (num_digits := len(extract_digits(match[0]))) >= 10:
            yield Span("phone", *match.span()), num_digits <= 15


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of a text."""
    return _NOT_DIGITS.sub("", text)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets. Scanning left from each domain is linear; one regex would be quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()
