"""Synthetic labelled findings to bootstrap the secret filter when no triaged findings are available yet.

All credentials are fake and come from a seeded generator. Each line is surrounded by words from the corpus dictionary
and matched against the same rules as real text.
"""

import random
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.secret_candidates import (
    HARMLESS_WORDS,
    ISSUER_PREFIXES,
    SAMPLE_FOLDERS,
    SECRET_WORDS,
    find_candidates,
)
from blotter.sources.tables import create_dataframe

# Common words in placeholders and config keys, and typical folder names for production code.
COMMON_WORDS = (
    *(
        "your",
        "here",
        "example",
        "change",
        "insert",
        "dummy",
        "sample",
        "default",
        "redacted",
        "placeholder",
        "value",
    ),
    *(
        "required",
        "config",
        "settings",
        "environ",
        "access",
        "client",
        "server",
        "database",
        "user",
        "admin",
        "name",
    ),
)
_FOLDERS = ("src", "app", "config", "deploy", "scripts", "web", "data")

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_ASSIGNMENTS = ("{}={}", '{} = "{}"', "{}: {}", '"{}": "{}"', "{} = '{}'")


class _LineGenerator:
    """Generates random lines containing either a credential or a false positive."""

    def __init__(self, dictionary: Sequence[str], seed: int) -> None:
        self.rng = random.Random(seed)
        self._dictionary = dictionary or COMMON_WORDS

    def words(self, min_words: int, max_words: int) -> list[str]:
        return self.rng.choices(
            self.rng.choice((self._dictionary, COMMON_WORDS)),
            k=self.rng.randint(min_words, max_words),
        )

    def _random(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.rng.choices(alphabet, k=self.rng.randint(min_length, max_length))
        )

    def _assigned(self, names: Sequence[str], value: str) -> str:
        return self.rng.choice(_ASSIGNMENTS).format(
            "_".join([*self.words(0, 1), self.rng.choice(names)]), value
        )

    def secret(self) -> str:
        choice = self.rng.choice
        prefix = choice(ISSUER_PREFIXES)
        pem = choice(("", "RSA ", "EC ", "OPENSSH ")) + "PRIVATE KEY-----"
        token_spec = (
            (string.ascii_uppercase + "234567", 16, 16)
            if prefix.isupper()
            else (_ALPHANUMERIC, 24, 80)
        )
        token = self._random(*token_spec)
        alphabet = choice(
            (_HEX, _HEX, _ALPHANUMERIC, _ALPHANUMERIC + "+_-", _ALPHANUMERIC + "!#$%&*")
        )
        line_weights = {
            self._assigned(SECRET_WORDS, self._random(alphabet, 8, 24)): 4,
            self._assigned(SECRET_WORDS, self._random(alphabet, 24, 72)): 3,
            self._assigned(SECRET_WORDS, prefix + token): 1,
            prefix + token: 5,
            "Bearer " + self._random(_ALPHANUMERIC, 24, 64): 1,
            f"postgres://{self.words(1, 1)[0]}:{self._random(_ALPHANUMERIC, 8, 24)}@db.example": 1,
            f"-----BEGIN {pem}\n{self._random(_ALPHANUMERIC + '+/', 64, 400)}\n-----END {pem}": 1,
        }
        return self.rng.choices(list(line_weights), list(line_weights.values()))[0]

    def false_alarm(self) -> str:
        choice = self.rng.choice
        name = "_".join([*self.words(1, 2), self.rng.choice(SECRET_WORDS)])
        masked = choice("x*0") * self.rng.randint(6, 40)
        references = (name, f"<{name}>", "${" + name.upper() + "}", f"settings.{name}")
        placeholder = choice((*references, masked, "".join(self.words(1, 2))))
        config_value = choice(
            ("_".join(self.words(1, 3)), self._random(string.digits + ".", 6, 14))
        )
        identifier = choice(
            (self._random(_HEX, 12, 64), str(uuid.UUID(int=self.rng.getrandbits(128))))
        )
        line_weights = {
            self._assigned(SECRET_WORDS, placeholder): 4,
            self._assigned(HARMLESS_WORDS, identifier): 3,
            self._assigned(COMMON_WORDS, config_value): 2,
            f"{choice((*HARMLESS_WORDS, *self.words(4, 4)))} {identifier}": 2,
            choice(("", "", "", "_", "-", "/")).join(self.words(3, 6)): 5,
            "".join(self.words(3, 4)).capitalize(): 1,
            "".join(word.capitalize() for word in self.words(3, 6)): 1,
            choice(ISSUER_PREFIXES)
            + choice((masked, "".join(self.words(2, 4)).upper())): 1,
            f"postgres://user:{placeholder}@db.example": 1,
        }
        return self.rng.choices(list(line_weights), list(line_weights.values()))[0]


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], n_lines: int = 6000, seed: int = 42
) -> DataFrame:
    """Generate labelled findings for `fit_filter` from `n_lines` lines, half of which contain a credential."""
    generator = _LineGenerator(dictionary, seed)
    rows = []
    for i in range(n_lines):
        is_secret = i % 2 == 0
        line = generator.secret() if is_secret else generator.false_alarm()
        suffix = generator.rng.choice(
            (
                "",
                "",
                "",
                "",
                ".",
                generator.rng.choice(string.punctuation) * generator.rng.randint(1, 3),
            )
        )
        text = " ".join([*generator.words(0, 3), line + suffix, *generator.words(0, 3)])
        in_sample_folder = generator.rng.random() < (0.1 if is_secret else 0.3)
        path = "/".join(
            [
                generator.rng.choice(SAMPLE_FOLDERS if in_sample_folder else _FOLDERS),
                *generator.words(0, 2),
            ]
        )
        candidates = find_candidates(
            text.upper() if generator.rng.random() < 0.15 else text
        )
        if len(candidates) == 1:
            rows.append(
                (
                    candidates[0].rule,
                    candidates[0].value,
                    path,
                    candidates[0].before,
                    candidates[0].after,
                    is_secret,
                )
            )
    schema = "rule string, value string, path string, before string, after string, is_secret boolean"
    return create_dataframe(spark, rows, schema)
