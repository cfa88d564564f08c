"""Generate annotated sentences to bootstrap a PII detector without a labelled corpus. All values are synthetic."""

import string
from random import Random

from milepost.llm.pii.candidates import KINDS, Span, extract_digits, passes_luhn
from milepost.llm.pii.features import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    iban_remainder,
)

# Template placeholders: # digit, ! non-zero digit, % hex digit, ^ uppercase letter, * letter or digit, ~ word.
_ALPHABETS = {
    "#": string.digits,
    "!": "123456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
# Formats that are PII regardless of context.
_DISTINCTIVE_TEMPLATES = {
    "email": [
        *("~.~@~.com", "~ [at] ~ [dot] org", "~##(at)~.net", "~ @ ~.de"),
        *("~.~ at ~ dot com", "~ at ~ dot net", "~ AT ~ DOT edu", "~.~ at ~.com"),
    ],
    "ip": [
        "2001:db8:%%%%:%%%%:%%%:%%%%:%%:%%%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
        "2001:db8::%%%",
        "2a0#:%%%%:%%::!",
    ],
    "card": [
        "4" + "#" * 15,
        "!" + "#" * 15,
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ],
    "phone": [
        "(!##) 555-####",
        "!##-555-####",
        "!##.555.####",
        "0! ## ## ## ##",
        "0!# #### ####",
        "0!#/#######",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE00" + "#" * 18,
        "DE00 #### #### #### #### ##",
        "GB00 ^^^^ #### #### #### ##",
        "FR00" + "#" * 23,
    ],
    "secret": ["sk_live_#" + "*" * 23, "ghp_#" + "*" * 35, "AKIA^^#^^^^#^^^#^^^^"],
}
# Formats that are PII only when preceded by a PII keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": ["~ at ~.com", "~ at ~.~.org"],
    "phone": ["!#########", "555-####", "!## ### ###"],
    "national_id": ["#########", "### ## ####"],
    "secret": ["%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"],
}
_NON_PII_TEMPLATES = [
    *(
        "20##-0!-1#",
        "1#.0!.19##",
        "0!/2#/20##",
        "20##-0!-2# 1#:3#:4#",
        "1#:2#:5#",
        "19##-20##",
        "(18##-19##)",
    ),
    *(
        "19## 19## 20## 20##",
        "! ### ###",
        "!#.###.###",
        "!#.######",
        "!####.##",
        "!######",
        "!#######",
    ),
    *(
        "!.#.#### (###)",
        "! ! !# !# !# !#",
        "978-#-###-#####-#",
        "%%:%%:%%:%%:%%:%%",
        "^^##^^^^####^^##",
    ),
    *(
        "~ at ~.com",
        "~ at ~.~.org",
        "~/~/~##/~/~_~",
        "~-~-~-~-20##",
        "~_~_~_~_v#",
        "1" + "#" * 12,
    ),
    *("~ at 1#.##", "~ at !.##", "~ at !#.#", "~ @ !.##"),
]
# Formats that are non-PII only when preceded by a non-PII keyword.
_REFERENCE_NUMBER_TEMPLATES = [
    "!" + "#" * 15,
    "####-####-####",
    "!##-###-####",
    "###-#######",
    "!" + "#" * 11,
]


def generate_synthetic_examples(
    n_examples: int = 4000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate sentences with their PII spans. Half are hard negatives that only resemble PII."""
    rng = Random(seed)
    return [
        (
            _generate_positive_example(rng)
            if index % 2
            else _generate_negative_example(rng)
        )
        for index in range(n_examples)
    ]


def _generate_positive_example(rng: Random) -> tuple[str, list[Span]]:
    kind = rng.choice(KINDS)
    template = rng.choice(
        _DISTINCTIVE_TEMPLATES[kind] + _AMBIGUOUS_TEMPLATES.get(kind, [])
    )
    has_keyword = template not in _DISTINCTIVE_TEMPLATES[kind] or rng.random() < 0.4
    value = _fill_template(template, rng)
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    # Fix the Luhn check digit for only some cards; the rest simulate typos.
    if kind == "card" and rng.random() < 0.6:
        value = next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    before, after = _generate_context(
        rng.choice(PII_KEYWORDS[kind]) if has_keyword else None, rng
    )
    return before + value + after, [Span(kind, len(before), len(before) + len(value))]


def _generate_negative_example(rng: Random) -> tuple[str, list[Span]]:
    templates = rng.choice(
        [_NON_PII_TEMPLATES] * 5
        + [_REFERENCE_NUMBER_TEMPLATES, *_AMBIGUOUS_TEMPLATES.values()]
    )
    has_keyword = templates is _REFERENCE_NUMBER_TEMPLATES or rng.random() < 0.4
    before, after = _generate_context(
        rng.choice(NON_PII_KEYWORDS) if has_keyword else None, rng
    )
    unit = f" {rng.choice(UNITS)}" if rng.random() < 0.15 else ""
    return before + _fill_template(rng.choice(templates), rng) + unit + after, []


def _generate_context(keyword: str | None, rng: Random) -> tuple[str, str]:
    prefix = (
        keyword + rng.choice([" ", ": ", " is ", ' = "', " number ", " ~ ~ "])
        if keyword
        else ""
    )
    before = "~ " * rng.randrange(6) + prefix
    after = rng.choice(["", ".", ", ~ ~", " ~ ~.", '" ~'])
    return _fill_template(before, rng), _fill_template(after, rng)


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(_ALPHABETS[char]) if char in _ALPHABETS else char

    return "".join(map(fill_placeholder, template))
