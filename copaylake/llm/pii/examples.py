"""Synthetic training data for teams without annotated texts: fake PII mixed with hard negatives."""

import base64
import string
import uuid
from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from copaylake.llm.pii.candidates import CUES, NON_PII_CUES, KEY_PREFIXES
from copaylake.llm.pii.rules import Span, iban_remainder, passes_luhn
from copaylake.sources.scratch import materialize

# Template placeholders: # is any digit, N a digit from 2 to 9, H a hex digit, O an octet (0-255) and W a word.
# These formats are PII regardless of context.
_PLAIN_FORMATS = {
    "email": (
        "W.W@W.com",
        "Wé##@W.W.fr",
        "W [at] W [dot] org",
        "W(at)W.de",
        "W_W at W dot net",
        "W[at]W[dot]uk",
    ),
    "ip": (
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2HHH:HHH:HHHH:H:HHHH:HH:HHHH:HHHH",
        "2HHH:HHH::HHHH:H",
        "fe80::HHHH:HHH:HH",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "6011############",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "+1 N##-N##-####",
        "+44 N# #### ####",
        "+49 N# ########",
        "+33 N ## ## ## ##",
        "+34 N## ### ###",
        "+N##########",
        "0N ## ## ## ##",
    ),
    "ssn": ("1##-##-####", "4##-##-####", "5##-##-####"),
    "iban": (
        "DE00####################",
        "FR00 #### #### #### #### #### ###",
        "ES00 #### #### #### #### ####",
    ),
}
# These formats are PII only when preceded by a cue word.
_CUED_FORMATS = {
    "card": ("37#############", "4############"),
    "phone": (
        "N#########",
        "0N# #######",
        "0N##/######",
        "N## ### ####",
        "N##-####",
        "0N#########",
        "N## ## ## ##",
    ),
    "ssn": ("N########", "N## ## ####"),
    "secret": (
        "H" * 12,
        "H" * 18,
        "H" * 24,
        "H" * 32,
        "H" * 40,
        "H" * 64,
        "W####",
        "W#W!",
        "W_W##",
    ),
}
_NON_PII_FORMATS = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20##",
    "20##-0N-1# 1#:N#:##",
    "1#:##:##",
    "19##-20##",
    "(19##) ###-###",
    "978-#-###-#####-#",
    "N.#.##",
    "N.##.####.###",
    "N ### ###",
    "N#.###.###",
    "N###.####",
    "##.###### ##.######",
    "#######",
    "N#########",
    "N########",
    "1############",
    "################",
    "#####-####",
    "O O O O O O",
    "W at W.com",
    "W at W.W",
    "W=W",
    "W: W",
    "W = W_W",
    "W=#######",
    "https://W.org/W/W-W-##",
    "W_W_W_W",
    "W-W-W-20##",
    "19## 19## 20##",
    "AB## #### #### ##",
    "HH:HH:HH",
    "H" * 18,
    "H" * 32,
    "H" * 40,
    "H" * 64,
)
_CUE_SEPARATORS = (" ", ": ", "=", " = ", " is ", '="', ' = "', ': "', "='")
_SYLLABLES = "a an be ch de el en er es in la le ment on que ra re st ta the tion to un ver".split()
_ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
_SPAN_ARROW_TYPE = pa.struct({"kind": "string", "start": "int32", "end": "int32"})
_ANNOTATED_ARROW_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)}
)


def generate_annotated_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Generate ``count`` texts with ground-truth ``spans``, each seeded by its row id for reproducibility."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [example(seed) for seed in batch["id"].to_pylist()],
                _ANNOTATED_ARROW_SCHEMA,
            )

    examples_df = spark.range(count).mapInArrow(generate_batches, _ANNOTATED_SCHEMA)
    # Generating and labelling in the same task would start a second Python worker per core, which then stays alive.
    return materialize(examples_df, "annotated")


def example(seed: int) -> dict:
    """Generate one annotated text containing up to four values, which may be adjacent."""
    rng = Random(seed)
    text = _random_text(rng, rng.randint(0, 6))
    spans = []
    for _ in range(rng.randint(1, 4)):
        kind, cue, value = _random_value(rng)
        separator = rng.choice(_CUE_SEPARATORS) if cue else ""
        text += rng.choice((str, str, str.title, str.upper))(cue) + separator
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            value
            + separator.strip(" :=is")
            + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
        )
        text += _random_text(rng, rng.choice((0, 1, 3, 6, 9)))
    return {"text": text.rstrip(), "spans": spans}


def _random_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, cue, value)``. The kind is None for a hard negative, and the cue may be empty."""
    draw = rng.random()
    if draw < 0.32:
        kind = rng.choice([*_PLAIN_FORMATS, "phone", "phone", "card"])
        return (
            kind,
            rng.choice(("", "", rng.choice(CUES[kind]))),
            _random_valid_value(rng, kind, _PLAIN_FORMATS),
        )
    if draw < 0.47:
        kind = rng.choice([*_CUED_FORMATS, "secret", "phone"])
        return (
            kind,
            rng.choice(CUES[kind]),
            _random_valid_value(rng, kind, _CUED_FORMATS),
        )
    if draw < 0.52:
        alphabet = rng.choice(
            (string.ascii_uppercase + "234567", string.ascii_letters + string.digits)
        )
        key = rng.choice(KEY_PREFIXES) + "".join(
            rng.choices(alphabet, k=rng.choice((16, 24, 36)))
        )
        return "secret", rng.choice(("", "", "key")), key
    if draw < 0.60:
        random_bytes = rng.randbytes(24)
        token = rng.choice(
            (
                str(uuid.UUID(bytes=random_bytes[:16])),
                base64.b64encode(random_bytes).decode(),
            )
        )
        return rng.choice(
            (
                ("secret", rng.choice(CUES["secret"]), token),
                (None, "id", token),
                (None, "", token),
            )
        )
    if draw < 0.64:
        return (
            None,
            "",
            (_random_word(rng) + _random_word(rng) + _random_word(rng)).upper(),
        )
    if draw < 0.68:
        return "secret", rng.choice(CUES["secret"]), _random_jwt(rng)
    cue = rng.choice(("", rng.choice(NON_PII_CUES)))
    if draw < 0.70:
        return (
            None,
            cue,
            _fill_template(
                rng, "https://W.W.org" + "/W-W-##" * rng.randint(2, 40) + ".html"
            ),
        )
    return None, cue, _fill_template(rng, rng.choice(_NON_PII_FORMATS))


def _random_valid_value(
    rng: Random, kind: str, formats: dict[str, tuple[str, ...]]
) -> str:
    value = _fill_template(rng, rng.choice(formats[kind]))
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(value[:-1] + digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value


def _random_jwt(rng: Random) -> str:
    """Generate a JWT-like token with random, dot-separated header, payload and signature segments."""
    sizes = rng.randint(15, 60), rng.randint(15, 600), rng.choice((32, 64, 256))
    return ".".join(
        base64.urlsafe_b64encode(rng.randbytes(size)).decode().rstrip("=")
        for size in sizes
    )


def _fill_template(rng: Random, template: str) -> str:
    generators: dict[str, Callable[[], str]] = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "H": lambda: rng.choice(string.hexdigits[:16]),
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: _random_word(rng),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def _random_text(rng: Random, num_words: int) -> str:
    return "".join(
        _random_word(rng) + rng.choice((" ", " ", " ", " ", ", ", ". "))
        for _ in range(num_words)
    )
