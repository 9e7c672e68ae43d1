"""Synthetic sentences with labelled spans, for bootstrapping a detector without real PII.

Each example contains one value: either synthetic PII or a hard negative that resembles it.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from starloom.llm.pii_candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    Span,
    iban_remainder,
    passes_luhn,
)

LabelledText = tuple[str, list[Span]]

# Template placeholders: each expands to a random character, and ~ expands to a random word.
_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "^": ascii_uppercase,
    "*": ascii_letters + digits,
}

# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~ at ~ dot net",
        "~é~.##@~#.~.com",
        "~@~.de",
    ),
    "ip": (
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "2a02:%%%:%%%%::%%%%",
        "fe80::%%%%:%%%%:%%%",
    ),
    "card": (
        "4###.####.####.###",
        "5###/####/####/###",
        "4### #### #### ###",
        "#" * 15,
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00^^^^" + "#" * 14,
        "ES00" + " ####" * 5,
    ),
    "secret": ("AKIA^^#^^^^#^^^^#^^^", "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
}

# Formats that are PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("#" * 10, "###-####", "### ### ###"),
    "national_id": ("#" * 9, "### ## ####"),
    "secret": ("%" * 31 + "#", "%" * 39 + "#", "%" * 63 + "#"),
}

# Dates, times, amounts, codes and paths.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.20##",
    "1#:3#:0#",
    "19## 20##",
    "### ### ### ###",
    "########",
    "#####-####",
    "978-#-####-####-#",
    "## ## ## ## ##",
    "1" + "#" * 12,
    "#" * 24,
    "^^## #### #### ####",
    "~ at ~.com",
    "~ at ~.~",
    "~-~-~-~-20##",
    "~/~/~_#/~/~",
    "~_~_~_~_v#",
    "~::add",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
)


def generate_synthetic_examples(count: int = 4000, seed: int = 0) -> list[LabelledText]:
    """Generate texts with labelled PII spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> LabelledText:
    kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
    draw = rng.random()
    is_pii = draw < 0.5
    if draw > 0.75:
        value = _fill_template(rng, rng.choice(_NON_PII_TEMPLATES))
        keywords = (
            "",
            rng.choice(NEGATIVE_KEYWORDS),
            "",
            rng.choice(CONTEXT_KEYWORDS[kind]),
        )
    elif draw > 0.3 and kind in _AMBIGUOUS_TEMPLATES:
        value = _fill_template(rng, rng.choice(_AMBIGUOUS_TEMPLATES[kind]))
        keywords = (
            CONTEXT_KEYWORDS[kind] if is_pii else ("", rng.choice(NEGATIVE_KEYWORDS))
        )
    else:
        is_pii = is_pii or kind not in ("card", "iban")
        value = _with_check_digits(
            kind, _fill_template(rng, rng.choice(_UNAMBIGUOUS_TEMPLATES[kind])), is_pii
        )
        keywords = (
            "",
            rng.choice(CONTEXT_KEYWORDS[kind] if is_pii else NEGATIVE_KEYWORDS),
        )

    keyword = rng.choice(keywords)
    delimiters = [(" ", ""), (": ", ""), (" is ", ""), (' = "', '"'), ("=", "")]
    opening, closing = rng.choice(delimiters)
    before = _fill_template(rng, rng.choice(["", "~ ~ ", "~, ~ ~ ", "~.\n"])) + (
        keyword and keyword + opening
    )
    after = (keyword and closing) + _fill_template(
        rng, rng.choice(["", " ~ ~", ". ~", ", ~ ##", "\n~"])
    )
    spans = [Span(kind, len(before), len(before) + len(value))] if is_pii else []
    return before + value + after, spans


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(_ALPHABETS[match[0]])

    return re.sub(r"[#%^*~]", expand_placeholder, template)


def _with_check_digits(kind: str, value: str, valid: bool) -> str:
    if kind == "card":
        return next(
            value + digit for digit in digits if passes_luhn(value + digit) == valid
        )
    if kind == "iban":
        return (
            f"{value[:2]}{(98 if valid else 97) - iban_remainder(value):02d}{value[4:]}"
        )
    return value
