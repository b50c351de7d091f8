"""Candidate generation and feature extraction for the PII span classifier.

The generators favor recall. They may emit overlapping spans, or the same span under several kinds.
"""

import re
from collections.abc import Iterator

from copaylake.llm.pii.rules import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    is_ipv4,
    passes_luhn,
)

# Context keywords that indicate each PII kind, or a non-PII number or code, in English, German,
# French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "commit",
    "checksum",
    "total",
    "id",
    "ref",
    "page",
)
# Access key prefixes used by well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "xoxb-", "sk_live_")

# Prefilter that matches every text containing a rule-based or candidate span. Valid in both re and RE2.
TRIGGER_PATTERN = (
    rf"[0-9@=:]|[\[(](?:at|AT)[\])]| (?:dot|DOT) |{'|'.join(KEY_PREFIXES)}"
)

_CONTEXT_CHARS = 32
_MAX_DIGIT_GROUPS = 7
_DIGIT_COUNTS = {"phone": range(7, 16), "card": range(13, 20), "ssn": range(9, 10)}
_NUMBER_PATTERN = re.compile(r"[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_AT_PATTERN = r"(?:@| ?[\[(]at[\])] ?| at | @ )"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_SECRET_CUE_PATTERN = rf"""(?<![^\W_])(?i:{'|'.join(CUES['secret'])})["']?"""
_ASSIGNED_VALUE_PATTERN = r"""[=:] {0,3}["']?([^\s"',;]{5,}[^\s"',;.])"""
_DOTTED_TOKEN_PATTERN = (
    r"(?a:(?=[\w+/.-]*?[0-9])((?:[\w+/-]++={0,2}\.{1,2})+[\w+/-]++={0,2}))"
)
# Each generator is a PII kind, a cheap prefilter regex, and a pattern whose capture group is the candidate.
_GENERATORS = tuple(
    (kind, re.compile(trigger), re.compile(pattern))
    for kind, trigger, pattern in (
        (
            "email",
            r"[@\[(]| dot | DOT ",
            rf"(?i)(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT_PATTERN}[\w-]{{1,63}}+(?:{_DOT_PATTERN}[\w-]++)+)",
        ),
        (
            "ip",
            r":[0-9A-Fa-f]{0,4}:",
            r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        ),
        ("ip", r"\[\.\]", r"(?<![0-9])([0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3})"),
        (
            "iban",
            r"[A-Z][A-Z][0-9][0-9]",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        ),
        ("secret", "[=:]", _ASSIGNED_VALUE_PATTERN),
        # A value preceded by a cue may be nested in a longer value, such as a URL.
        ("secret", "[=:]", _SECRET_CUE_PATTERN + _ASSIGNED_VALUE_PATTERN),
        (
            "secret",
            r"\.[\w+/-]",
            rf"""{_SECRET_CUE_PATTERN}(?: {{0,3}}[=:] {{0,3}}| is | )["']?{_DOTTED_TOKEN_PATTERN}""",
        ),
        (
            "secret",
            f"[0-9]|{'|'.join(KEY_PREFIXES)}",
            r"(?a)(?<![\w+/-])(?![A-Za-z][a-z]*+\b(?![+/-]))([\w+/-]{16,})",
        ),
    )
)
_CUE_PATTERNS = {
    kind: re.compile(rf"(?s).*(?<![^\W_])(?:{'|'.join(words)})(?![^\W_])")
    for kind, words in {**CUES, "harmless": NON_PII_CUES}.items()
}
_FORMAT_CHECKS = {
    "email": lambda value: re.search(r"(?i)@|[\[(]at[\])]| at .* dot ", value),
    "ip": lambda value: (
        value.count(":") == 7 or value.count("::") == 1
        if ":" in value
        else is_ipv4(value)
    ),
    "card": passes_luhn,
    "phone": lambda value: re.fullmatch(
        r"(\+?1[ .-])?(\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}", value
    ),
    "ssn": lambda value: re.fullmatch(r"(?!000|666|9)\d{3}-\d\d-\d{4}", value),
    "iban": lambda value: iban_remainder(value) == 1,
    "secret": lambda value: value.startswith(KEY_PREFIXES),
}


def find_candidate_spans(text: str) -> list[Span]:
    """Return the distinct candidate spans in a text, in deterministic order."""
    spans = set(_find_number_spans(text))
    for kind, trigger, pattern in _GENERATORS:
        if trigger.search(text):
            spans.update(Span(kind, *match.span(1)) for match in pattern.finditer(text))
    return sorted(spans)


def extract_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    digits = extract_digits(value)
    digits_before, digits_after = (
        re.match(r"[ ()./+-]{0,2}([0-9]*)", context)[1]
        for context in (left_context[::-1], right_context)
    )
    return [
        *(span.kind == kind for kind in KINDS),
        bool(_FORMAT_CHECKS[span.kind](value)),
        len(value),
        len(digits),
        int(digits[:1] or -1),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        len(set(value)),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        *(value.count(separator) for separator in " -./+=:"),
        value.count("(") - value.count(")"),
        len(digits_before),
        len(digits_after),
        _character_class(left_context[-1:]),
        _character_class(right_context[:1]),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        _cue_distance(span.kind, left_context),
        _cue_distance("harmless", left_context),
    ]


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield every run of digit groups with a valid digit count for some kind, so adjacent numbers can be separated."""
    for run in _NUMBER_PATTERN.finditer(text):
        groups = [match.span() for match in re.finditer("[0-9]+", run[0])]
        for first_group, (offset, _) in enumerate(groups):
            start = run.start() + offset
            start -= text[max(start - 1, 0) : start] in ("+", "(")
            num_digits = 0
            for group_start, group_end in groups[
                first_group : first_group + _MAX_DIGIT_GROUPS
            ]:
                num_digits += group_end - group_start
                kinds = (
                    kind
                    for kind, counts in _DIGIT_COUNTS.items()
                    if num_digits in counts
                )
                yield from (
                    Span(kind, start, run.start() + group_end) for kind in kinds
                )


def _character_class(character: str) -> int:
    """Rank a character from strongest delimiter (0) to most likely part of the value (6)."""
    for rank, members in enumerate((" \t\r\n", "\"'", ",;!?.", "=:", "-/()+")):
        if character in members:
            return rank
    return 5 + character.isalnum()


def _cue_distance(kind: str, left_context: str) -> int:
    cue_match = _CUE_PATTERNS[kind].match(left_context)
    return len(left_context) - cue_match.end() if cue_match else 2 * _CONTEXT_CHARS
