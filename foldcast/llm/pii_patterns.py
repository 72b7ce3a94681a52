"""Regex detection and validation of PII in standard formats.

The patterns avoid catastrophic backtracking, so matching takes linear time on any input.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from foldcast.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_PATTERN = re.compile("[0-9]")


def passes_luhn(number: str) -> bool:
    """Return whether the digits in ``number`` pass the Luhn checksum."""
    values = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(number))]
    return (
        sum(values[0::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    return 12 <= len(_DIGIT_PATTERN.findall(text)) <= 19 and passes_luhn(text)


def _is_phone(text: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(text)) <= 15


_NUMERIC_DETECTORS = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start()


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind that pass validation."""
    spans = list(_find_emails(text))
    if first_digit := _DIGIT_PATTERN.search(text):
        for kind, (pattern, is_valid) in _NUMERIC_DETECTORS.items():
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            spans += (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
    return spans
