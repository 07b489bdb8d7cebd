"""Synthetic training data for the secret tagger, for corpora without labelled secrets.

Random strings in common credential formats, along with harmless hard negatives, are injected into
ordinary text. All values are randomly generated.
"""

import random
import re
import string
import uuid
from collections.abc import Sequence
from typing import NamedTuple

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits

_SECRET_KEY_NAMES = """
    password passwd pwd passphrase db_password secret client_secret token auth_token access_token
    key api_key apikey access_key private_key credential credentials
""".split()
_NON_SECRET_KEY_NAMES = """
    name user username host port path url email version id request_id order model date timeout mode
    file title class region colour phone
""".split()

# Well-known access token prefixes.
_TOKEN_PREFIXES = ("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "hf_", "npm_", "AIza")

_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}='{value}';",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
    "my {name} is {value}.",
)
_GENERIC_TEMPLATES = ("{value}", "{value},", "{value}.", '"{value}"', "({value})")
_SECRET_TEMPLATES = (
    "Authorization: Bearer {value}",
    "postgres://admin:{value}@db.example.org/main",
)


class Example(NamedTuple):
    """A text and the ``(start, end)`` code point offsets of its secrets."""

    text: str
    spans: Sequence[tuple[int, int]]


def inject_synthetic_values(text: str, count: int, rng: random.Random) -> Example:
    """Insert ``count`` synthetic values between the words of ``text``, about half being secrets."""
    boundaries = [0, *(match.end() for match in re.finditer(r"[ \n]", text))]
    augmented, spans, cursor = "", [], 0
    for offset in sorted(rng.choices(boundaries, k=count)):
        is_secret = rng.random() < 0.5
        template, value = (
            _random_secret(rng) if is_secret else _random_hard_negative(rng)
        )
        name = rng.choice(_SECRET_KEY_NAMES if is_secret else _NON_SECRET_KEY_NAMES)
        name = rng.choice([name, name, name.upper(), name.title()])
        prefix, _, suffix = template.replace("{name}", name).partition("{value}")
        augmented += text[cursor:offset] + prefix
        if is_secret:
            spans.append((len(augmented), len(augmented) + len(value)))
        augmented = augmented + value + suffix + rng.choice("  \n")
        cursor = offset
    return Example(augmented + text[cursor:], spans)


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_word(rng: random.Random) -> str:
    return _random_string(rng, string.ascii_lowercase, 3, 9)


def _random_nickname(rng: random.Random) -> str:
    return (
        _random_word(rng).title()
        + _random_string(rng, string.digits, 1, 4)
        + _random_word(rng)
    )


def _random_secret(rng: random.Random) -> tuple[str, str]:
    """Return a random ``(template, value)`` pair for a secret.

    Short passwords are only identifiable from context, so they never use the generic templates.
    """
    if rng.random() < 0.3:
        passwords = (
            _random_string(rng, _ALPHANUMERIC, 8, 16),
            _random_nickname(rng),
            _random_word(rng) + _random_string(rng, string.digits, 1, 4),
            rng.choice("!#$%&*@").join(
                _random_string(rng, _ALPHANUMERIC, 3, 8) for _ in range(2)
            ),
        )
        return rng.choice(_ASSIGNMENT_TEMPLATES + _SECRET_TEMPLATES), rng.choice(
            passwords
        )
    keys = (
        _random_string(rng, _HEX, 24, 64),
        _random_string(rng, _HEX.upper(), 24, 64),
        _random_string(rng, _ALPHANUMERIC, 20, 48),
        _random_string(rng, _ALPHANUMERIC + "+/", 24, 64) + "=" * rng.randint(0, 2),
        rng.choice(_TOKEN_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        "AKIA" + _random_string(rng, string.ascii_uppercase + string.digits, 16, 16),
        "eyJ"
        + ".".join(_random_string(rng, _ALPHANUMERIC + "_-", 17, 60) for _ in range(3)),
    )
    return rng.choice(
        _ASSIGNMENT_TEMPLATES + _SECRET_TEMPLATES + _GENERIC_TEMPLATES
    ), rng.choice(keys)


def _random_hard_negative(rng: random.Random) -> tuple[str, str]:
    randint = rng.randint
    values = (
        _random_word(rng),
        _random_string(rng, string.ascii_lowercase, 10, 32),
        _random_string(rng, string.ascii_uppercase, 3, 32),
        _random_string(rng, string.digits, 1, 18),
        _random_word(rng)
        + "".join(_random_word(rng).title() for _ in range(randint(1, 3))),
        rng.choice("_-").join(_random_word(rng) for _ in range(randint(2, 4))),
        f"{_random_word(rng)}{randint(1, 999)}",
        _random_nickname(rng),
        f"{_random_word(rng)}.{randint(1, 99)}@{_random_word(rng)}{randint(1, 9)}.example.com",
        f"{_random_word(rng)}.{randint(1, 99)}@{_random_word(rng)}{randint(1, 9)}.example.org".upper(),
        f"https://example.org/{_random_word(rng)}/{randint(1, 9999)}",
        f"/{_random_word(rng)}/{_random_word(rng)}/{_random_word(rng)}_{randint(1, 99)}.txt",
        ".".join(str(randint(0, 255)) for _ in range(randint(2, 4))),
        f"{randint(1990, 2030)}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(0, 23):02}:00:00Z",
        f"+1 ({randint(200, 999)}) 555-{randint(0, 9999):04}",
        str(uuid.UUID(int=rng.getrandbits(128))),
        f"{rng.choice(_SECRET_KEY_NAMES)} {rng.choice(['is ', 'of ', ''])}{_random_word(rng)}",
    )
    return rng.choice(_ASSIGNMENT_TEMPLATES + _GENERIC_TEMPLATES * 2), rng.choice(
        values
    )
