"""Synthetic training examples for the secret tagger.

Real credentials must never be collected as labels. The tagger is trained on randomly generated ones instead, injected
into corpus passages, config files and source code alongside hard negatives (non-secret strings that look similar).
"""

import string
import uuid
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = "0123456789abcdef"

# Publicly documented access token formats, as (prefix, suffix alphabet, suffix length).
_PREFIXED_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _URL_SAFE, 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("npm_", _ALPHANUMERIC, 36),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC, 32),
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "client_secret",
    "token",
    "access_token",
    "api_key",
    "apikey",
    "private_key",
    "auth",
    "credentials",
    "DB_PASSWORD",
    "SECRET_KEY",
)
_NON_SECRET_NAMES = (
    "name",
    "host",
    "port",
    "user",
    "path",
    "id",
    "request_id",
    "version",
    "mode",
    "region",
    "class",
    "handler",
    "url",
    "date",
    "LOG_LEVEL",
)
_ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ("{} = ", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ('"{}": "', '",'),
    ("{}='", "'"),
)
_STATEMENT_TEMPLATES = (
    "{} = {}",
    "{} = {}({})",
    "    '{}': '{}',",
    'if {} == "{}": return {}',
    "{}({}={})",
    "# {} {}: {}",
)
_LAYOUTS = (("prose", 0), ("prose", 1), ("prose", 6), ("settings", 12), ("code", 4))
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "required",
    "${TOKEN}",
    "<your-key>",
    "********",
    "TODO",
)
_WORDS = (
    "the",
    "of",
    "and",
    "is",
    "your",
    "to",
    "reset",
    "password",
    "token",
    "secret",
    "key",
    "user",
    "server",
    "request",
    "handler",
    "factory",
    "config",
    "default",
    "update",
    "report",
    "internationalization",
    "responsibilities",
    "manager",
    "connection",
)


class LabelledExample(NamedTuple):
    """UTF-8 encoded text and the byte ranges of its secrets."""

    text: bytes
    secrets: list[tuple[int, int]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[LabelledExample]:
    """Generate ``count`` examples, cycling through prose (zero, one or several insertions), config and source code."""
    rng = Random(seed)
    examples = []
    for index in range(count):
        kind, n_insertions = _LAYOUTS[index % len(_LAYOUTS)]
        if kind == "prose":
            base_parts = (
                passages[index % len(passages)].split(" ")
                if passages
                else rng.choices(_WORDS, k=60)
            )
        else:
            base_parts = [
                _generate_statement(rng) for _ in range(24 if kind == "code" else 0)
            ]
        segments = [(part, "", "") for part in base_parts]
        for _ in range(n_insertions):
            segment = (
                _generate_secret(rng)
                if rng.random() < 0.5
                else (_generate_hard_negative(rng), "", "")
            )
            segments.insert(rng.randint(0, len(segments)), segment)
        examples.append(_build_example(segments, " " if kind == "prose" else "\n"))
    return examples


def _build_example(
    segments: list[tuple[str, str, str]], separator: str
) -> LabelledExample:
    text, secret_spans = bytearray(), []
    for prefix, secret, suffix in segments:
        text += prefix.encode()
        if secret:
            secret_spans.append((len(text), len(text) + len(secret)))
        text += f"{secret}{suffix}{separator}".encode()
    return LabelledExample(bytes(text), secret_spans)


def _generate_secret(rng: Random) -> tuple[str, str, str]:
    """Generate a random credential with its surrounding text, as (prefix, secret, suffix)."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    key_prefix, alphabet, length = rng.choice(_PREFIXED_KEY_FORMATS)
    key = rng.choice(
        [
            key_prefix + random_string(alphabet, length, length),
            random_string(rng.choice([_ALPHANUMERIC, _BASE64, _HEX]), 24, 48),
            f"eyJ{random_string(_URL_SAFE, 17, 33)}.eyJ{random_string(_URL_SAFE, 30, 70)}.{random_string(_URL_SAFE, 43, 43)}",
        ]
    )
    password = random_string(
        rng.choice([_ALPHANUMERIC, string.ascii_lowercase + string.digits, _HEX]), 8, 20
    )
    prefix, suffix = rng.choice(_ASSIGNMENT_TEMPLATES)
    prefix = prefix.format(rng.choice(_SECRET_NAMES))
    pem_body = "\n".join(random_string(_BASE64, 64, 64) for _ in range(3))
    variant_weights = {
        ("", key, ""): 6,
        (prefix, key, suffix): 4,
        (prefix, password, suffix): 6,
        ("Authorization: Bearer ", key, ""): 1,
        ("-----BEGIN PRIVATE KEY-----\n", pem_body, "\n-----END PRIVATE KEY-----"): 1,
    }
    return rng.choices(list(variant_weights), list(variant_weights.values()))[0]


def _generate_hard_negative(rng: Random) -> str:
    """Generate a non-secret string that could be mistaken for a secret, such as a UUID, URL or placeholder."""
    words = rng.choices(_WORDS, k=rng.randint(2, 4))
    randint = rng.randint
    value = rng.choice(
        [
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
            words[0] + "".join(map(str.title, words[1:])),
            "_".join(words).upper(),
            " ".join(words),
            f"https://example.org/{'/'.join(words)}/{randint(1, 99999)}",
            f"{words[0]}{randint(1, 999)}@example.com",
            ".".join(str(randint(0, 255)) for _ in range(4)),
            f"{randint(1990, 2030)}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(0, 23):02}:00:00Z",
            f"+1 ({randint(200, 999)}) 555-{randint(0, 9999):04}",
            str(randint(0, 10 ** randint(1, 13))),
        ]
    )
    prefix, suffix = rng.choice(_ASSIGNMENT_TEMPLATES)
    non_secret_assignment = (
        prefix.format(rng.choice(_NON_SECRET_NAMES)) + value + suffix
    )
    placeholder_assignment = (
        prefix.format(rng.choice(_SECRET_NAMES)) + rng.choice(_PLACEHOLDERS) + suffix
    )
    return rng.choices(
        [value, non_secret_assignment, placeholder_assignment], [3, 3, 1]
    )[0]


def _generate_statement(rng: Random) -> str:
    """Generate a secret-free line of code with identifiers like ``user_id``, ``HTTPServer`` or ``ISO8859-2``."""

    def random_part() -> str:
        abbreviation = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 6)))
        apply_case = rng.choice([str.lower, str.lower, str.upper, str.title])
        numeric_suffix = str(rng.randrange(10 ** rng.randint(1, 4))) * (
            rng.random() < 0.2
        )
        return (
            apply_case(rng.choice([abbreviation, rng.choice(_WORDS)])) + numeric_suffix
        )

    def random_identifier() -> str:
        return rng.choice(["", "_", "_", ".", "-", "/"]).join(
            random_part() for _ in range(rng.randint(1, 3))
        )

    return rng.choice(_STATEMENT_TEMPLATES).format(
        random_identifier(), random_identifier(), random_identifier()
    )
