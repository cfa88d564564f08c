"""Extract format and context features from candidate spans for the PII classifier."""

import re
from collections import Counter
from math import log2

from milepost.llm.pii.candidates import KINDS, Span, extract_digits, passes_luhn

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
PII_KEYWORDS = {
    "email": ["email", "mail", "contact", "write", "courriel", "correo"],
    "ip": ["ip", "ipv6", "host", "address", "client", "server"],
    "card": [
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ],
    "phone": [
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "cell",
        "telefon",
        "téléphone",
        "teléfono",
    ],
    "national_id": ["ssn", "social", "security", "taxpayer", "passport"],
    "iban": ["iban", "account", "bank", "konto", "compte", "cuenta"],
    "secret": [
        "token",
        "key",
        "secret",
        "password",
        "bearer",
        "apikey",
        "passwort",
        "clave",
    ],
}
# Keywords and units that typically precede or follow a non-PII number.
NON_PII_KEYWORDS = [
    *(
        "order",
        "invoice",
        "ticket",
        "tracking",
        "serial",
        "part",
        "isbn",
        "ref",
        "version",
        "build",
    ),
    *(
        "commit",
        "sha",
        "checksum",
        "hash",
        "date",
        "time",
        "timestamp",
        "total",
        "price",
        "population",
    ),
]
UNITS = ["usd", "eur", "dollars", "euros", "km", "kg", "bytes", "people", "units", "ms"]

_CONTEXT_CHARS = 40
_WORD = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b"
)
_YEAR = re.compile(r"(?:1[5-9]|20)\d\d")


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    kind_one_hot = [span.kind == kind for kind in KINDS]
    return [
        *kind_one_hot,
        *_format_features(text[span.start : span.end]),
        *_context_features(span.kind, before, after),
    ]


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    groups = _WORD.findall(value) or [""]
    char_counts = Counter(value)
    compact = "".join(groups)
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(n / len(value) * log2(n / len(value)) for n in char_counts.values()),
        *(char_counts[char] for char in " .-/:([@_"),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        min(map(len, groups)),
        max(map(len, groups)),
        value[0] in "+0(",
        value.split()[0].isalpha(),
        "dot" in value.lower(),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        15 <= len(compact) <= 34 and compact.isascii() and iban_remainder(compact) == 1,
        bool(_DATE.match(value)),
        all(map(_YEAR.fullmatch, groups)),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    preceding_words = _WORD.findall(before.lower())[::-1]
    following_words = _WORD.findall(after.lower())

    def score_proximity(keywords: list[str]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in keywords
            ),
            0,
        )

    return [
        score_proximity(PII_KEYWORDS[kind]),
        score_proximity(NON_PII_KEYWORDS),
        any(word in UNITS for word in following_words[:1]),
        before.rstrip(" \"'").endswith((":", "=")),
        before.endswith(("$", "€", "£", "#", "/", ".", "-")),
        before[-1:].isalnum() or after[:1].isalnum(),
        bool(re.search(r"\d[ .,:/-]$", before[-2:]) or re.match(r"[ .,:/-]\d", after)),
    ]
