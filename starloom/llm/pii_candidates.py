"""Strict and candidate PII patterns, and feature extraction for candidate spans."""

import math
import re
from collections import Counter
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A range of code points in a text, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


# (pattern, validator) for each format that needs no model. (*SKIP) does not affect the matches;
# it avoids retrying a long run of letters or digits from every position.
STRICT_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

# High-recall patterns. Their matches can overlap, and the model selects among them.
CANDIDATE_PATTERNS = {
    "email": re.compile(rf"(?i)(?<![\w.%+-])[\w.%+-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)+"),
    "ip": re.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])"),
    "card": re.compile(r"(?<!\w)[0-9]{4}([ ./-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}(?!\w)"),
    "phone": re.compile(
        r"(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,5}[ .-]?)"
        r"[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?!\w)"
    ),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    "iban": re.compile(
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    "secret": re.compile(r"(?a)(?<![\w/+-])(?=[\w/+-]*[0-9])[\w/+-]{20,}={0,2}"),
}

# Texts that don't match this prefilter are skipped, so it must match within every match of the
# patterns above. It behaves the same in the Java and Python regex engines.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[\[({](?:at|dot)[\])}]| dot | at [^ .]+\.[^ .]|[a-f:]:[a-f]"
)

# Keywords preceding a span that indicate each PII kind, and keywords that indicate non-PII.
CONTEXT_KEYWORDS = {
    "email": ("contact", "correo", "courriel", "email", "mail", "write"),
    "ip": ("address", "client", "host", "ip", "ipv6"),
    "card": ("amex", "card", "carte", "karte", "mastercard", "tarjeta", "visa"),
    "phone": (
        "call",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "national_id": ("social", "ssn", "taxpayer"),
    "iban": ("account", "bank", "compte", "cuenta", "iban", "konto"),
    "secret": ("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
}
NEGATIVE_KEYWORDS = (
    "build",
    "checksum",
    "commit",
    "date",
    "invoice",
    "isbn",
    "model",
    "order",
    "page",
    "part",
    "price",
    "sha",
    "sku",
    "time",
    "total",
    "tracking",
    "version",
)

_CONTEXT_CHARS = 40
_LETTERS = re.compile(r"[^\W\d_]+6?")


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each strict pattern that pass its validator."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, pattern in CANDIDATE_PATTERNS.items()
        for match in pattern.finditer(text)
    ]


def features(text: str, span: Span) -> list[float]:
    """Return a feature vector encoding a candidate's kind, format and context."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in CANDIDATE_PATTERNS]
    value = text[span.start : span.end]
    return (
        kind_one_hot
        + _format_features(span.kind, value)
        + _context_features(span.kind, before, after)
    )


def _format_features(kind: str, value: str) -> list[float]:
    digit_run_lengths = [len(run) for run in re.findall("[0-9]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        len(value),
        sum(digit_run_lengths),
        len(digit_run_lengths),
        digit_run_lengths[0],
        digit_run_lengths[-1],
        max(digit_run_lengths),
        sum(map(str.isalpha, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        *(value.count(char) for char in " .-:/_(@"),
        "::" in value,
        value.startswith("0"),
        bool(re.search(r"(?i)[\[({](at|dot)| dot ", value)),
        bool(re.fullmatch(r"(?i)[0-9a-f]+", value)),
        kind == "card"
        and passes_luhn(value)
        or kind == "iban"
        and iban_remainder(value) == 1,
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    preceding_words = _LETTERS.findall(before.lower())[-3:]
    return [
        any(word in CONTEXT_KEYWORDS[kind] for word in preceding_words),
        any(
            word in keywords
            for other_kind, keywords in CONTEXT_KEYWORDS.items()
            if other_kind != kind
            for word in preceding_words
        ),
        any(word in NEGATIVE_KEYWORDS for word in preceding_words),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith(('"', "'")),
        before.rstrip(" .-/")[-1:].isdigit(),
        after.lstrip(" .-/")[:1].isdigit(),
    ]
