"""Synthetic text generation and reference implementations for the text operator tests."""

import re
from random import Random

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_random_words(
    rng: Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random alphabetic words, some containing non-ASCII letters."""
    digit_to_letter = str.maketrans("0123456789", "aenrstéloß")
    return [
        str(rng.randrange(vocab_size) * 37).translate(digit_to_letter)
        for _ in range(n_words)
    ]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def _is_luhn_valid(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def find_pii_reference(text: str | None) -> list[tuple[str, int, int]]:
    """Return validated PII regex matches, ordered by start offset and then by pattern order."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda candidate, digits: True,
        "ip": lambda candidate, digits: max(map(int, candidate.split("."))) <= 255,
        "card": lambda candidate, digits: 12 <= len(digits) <= 19
        and _is_luhn_valid(digits),
        "phone": lambda candidate, digits: 9 <= len(digits) <= 15,
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if validators[pii_type](match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])
