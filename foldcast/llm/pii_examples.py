"""Synthetic training data for an unlabelled corpus, made by inserting fake PII into its text.

The generated values include formats that the regex patterns miss. They are mixed with hard
negatives such as dates, prices and hashes, which the tagger must learn to ignore.
"""

import re
from collections.abc import Sequence
from random import Random
from string import digits, hexdigits

from foldcast.llm.pii_patterns import passes_luhn
from foldcast.llm.tagger import Example, Span

# Template placeholders: # is a digit, ~ a hex digit, {w} a word and {n} an integer from 0 to 255.
_PII_TEMPLATES = {
    "email": (
        "{w}@{w}.com",
        "{w}.{w}@{w}.org",
        "{w}.##@{w}#.{w}.com",
        "{w}_{w}#@{w}.{w}.net",
        "{w} [at] {w} [dot] com",
        "{w}.{w}(at){w}.org",
        "{w}##[at]{w}[dot]net",
    ),
    "ip": (
        "{n}.{n}.{n}.{n}",
        "10.#.{n}.{n}",
        "{n}[.]{n}[.]{n}[.]{n}",
        "2001:db8:~~~~::~~~:~~~~",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### ### ###",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "0###/#######",
    ),
}
_NON_PII_TEMPLATES = (
    "{n}",
    "#",
    "#.#",
    "#.#.",
    "v#.{n}.#",
    "19##",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#:3#",
    "${n}.##",
    "{n},###,###",
    "{n}%",
    "######",
    "(19##)",
    "[{n}]",
    "[{w}]",
    "({w})",
    "@{w}",
    "{w}@",
    "{w}-{w}",
    "{w}_{w}",
    "{w}.txt",
    "www.{w}.com",
    "https://{w}.org/{w}/####",
    '{w} = "' + "~" * 40 + '"',
    "~~~~~~~",
    "| {w} |",
    "{n} + {n}",
)
_PUNCTUATION = ".,;:!?*#$%&)\"'"
_FALLBACK_PROSE = (
    "Please write to us or call if anything in this short notice is not clear to you."
)
_POSSIBLE_PII_PATTERN = re.compile(r"\S*[0-9@]\S*\s?")


def _fill_template(template: str, vocabulary: Sequence[str], rng: Random) -> str:
    choices = {"#": digits, "~": hexdigits[:16], "{w}": vocabulary, "{n}": range(256)}
    return re.sub(
        r"#|~|\{[wn]\}", lambda match: str(rng.choice(choices[match[0]])), template
    )


def _generate_value(kind: str | None, vocabulary: Sequence[str], rng: Random) -> str:
    value = _fill_template(
        rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)), vocabulary, rng
    )
    if kind == "card":
        return next(
            filter(passes_luhn, (value[:-1] + check_digit for check_digit in digits))
        )
    return value


def generate_examples(
    excerpts: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate ``n_examples`` short labelled texts by mixing ``excerpts`` with synthetic values.

    Words containing a digit or ``@`` are first removed from the excerpts, as they could be
    unlabelled PII.
    """
    rng = Random(seed)
    tokens = re.findall(
        r"\S+\s",
        _POSSIBLE_PII_PATTERN.sub("", "\n".join([*excerpts, _FALLBACK_PROSE, ""])),
    )
    vocabulary = re.findall(r"[^\W\d_]{2,10}", "".join(tokens).lower())
    examples = []
    for _ in range(n_examples):
        text = ""
        spans = []
        token_index = rng.randrange(len(tokens))
        is_uppercase = rng.random() < 0.05
        target_length = rng.choice((1, 45, 45, 45, 100, 100))
        while len(text) < target_length:
            kind = None
            token_index = (token_index + 1) % len(tokens)
            value = tokens[token_index][:-1]
            separator = tokens[token_index][-1]
            if rng.random() < 0.3:
                kind = rng.choice((*_PII_TEMPLATES, None, None, None))
                value = _generate_value(kind, vocabulary, rng)
            if rng.random() < 0.15:
                separator = (
                    rng.choice(_PUNCTUATION) * rng.choice((1, 1, 1, 3)) + separator
                )
            value = value.upper() if is_uppercase else value
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + separator
        examples.append((text[:-1], spans))
    return examples
