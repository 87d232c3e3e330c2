"""Candidate secret detection, and feature extraction for separating real secrets from false positives."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

# Candidate patterns, most specific first. The capture group is the candidate. Valid in both re and RE2.
RULES = {
    "private_key": r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=\\]+-----END [A-Z ]{0,20}PRIVATE KEY-----)",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{4,256})@",
    "assignment": r"""[A-Za-z_]["']? {0,3}(?:=>|:=|=|:) {0,3}["']?([^\s"'`,;=/][^\s"'`,;]{5,})""",
    "token": r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
}

# Credential prefixes used by well-known services.
ISSUER_PREFIXES = tuple(
    "AKIA ASIA AIza ghp_ gho_ github_pat_ glpat- xoxb- xoxp- sk- sk_live_ eyJ".split()
)

# Keywords that precede a credential, keywords that precede a harmless random string, and sample code directories.
SECRET_WORDS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "key",
    "apikey",
    "auth",
    "bearer",
    "credential",
)
HARMLESS_WORDS = (
    "sha",
    "md5",
    "hash",
    "checksum",
    "digest",
    "commit",
    "revision",
    "id",
    "uuid",
    "etag",
    "version",
)
SAMPLE_FOLDERS = ("test", "tests", "example", "examples", "docs", "fixtures", "samples")

CONTEXT_CHARS = 48
_CHAR_CLASSES = "aA0-"
_PATH_BUCKETS = 8
_WORD_BUCKETS = 16
_NAME_PART = re.compile(r"md5|[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PATTERNS = {rule: re.compile(pattern, re.ASCII) for rule, pattern in RULES.items()}


class Candidate(NamedTuple):
    """A `value` that matches a `rule`, with its half-open range in code points and its surrounding context."""

    rule: str
    start: int
    end: int
    value: str
    before: str
    after: str


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidates in `text`, sorted by position. On overlap, the more specific rule takes precedence."""
    candidates, covered = [], bytearray(len(text))
    for rule, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                context = (
                    text[max(start - CONTEXT_CHARS, 0) : start],
                    text[end : end + CONTEXT_CHARS],
                )
                candidates.append(Candidate(rule, start, end, match[1], *context))
    return sorted(candidates, key=lambda candidate: candidate.start)


class Featuriser:
    """Extracts a candidate's features: length, character transitions, dictionary coverage, path and context words."""

    def __init__(self, dictionary: Iterable[str]) -> None:
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in {*dictionary, *SECRET_WORDS}:
            self._words.add_word(word)
        self._words.make_automaton()

    def __call__(
        self, rule: str, value: str, path: str, before: str, after: str
    ) -> list[float]:
        preceding = _split_identifier(before)[-3:]
        following = _split_identifier(after)[:2]
        path_parts = _split_identifier(path)
        return [
            *(rule == name for name in RULES),
            len(value),
            value.startswith(ISSUER_PREFIXES),
            *_character_features(value),
            self.coverage(value),
            any(part in SAMPLE_FOLDERS for part in path_parts),
            *_hash_features(path_parts, _PATH_BUCKETS),
            *(
                _keyword_proximity(preceding, keywords)
                for keywords in (SECRET_WORDS, HARMLESS_WORDS)
            ),
            *_hash_features(preceding + following, _WORD_BUCKETS),
        ]

    def coverage(self, value: str) -> float:
        """Return the fraction of characters in `value` covered by dictionary words."""
        covered = bytearray(len(lowercased := value.lower()))
        for last_idx, length in self._words.iter(lowercased):
            covered[last_idx + 1 - length : last_idx + 1] = b"\1" * length
        return covered.count(1) / max(len(covered), 1)


def _character_features(value: str) -> list[float]:
    """Compute entropy and the frequencies of character classes, class transitions and sequential runs such as abc."""
    n = max(len(value), 1)
    classes = [
        "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-"
        for c in value
    ]
    transitions = Counter(pairwise(classes))
    return [
        sum(count * math.log2(n / count) for count in Counter(value).values()) / n,
        sum(c in "0123456789abcdefABCDEF" for c in value) / n,
        sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / n,
        sum(count for (a, b), count in transitions.items() if a != b) / n,
        *(classes.count(char_class) / n for char_class in _CHAR_CLASSES),
        *(transitions[a, b] / n for a in _CHAR_CLASSES for b in _CHAR_CLASSES),
    ]


def _split_identifier(text: str) -> list[str]:
    return [part.lower() for part in _NAME_PART.findall(text)]


def _keyword_proximity(preceding: list[str], keywords: tuple[str, ...]) -> float:
    return max(
        (
            1 / distance
            for distance, word in enumerate(reversed(preceding), 1)
            if word in keywords
        ),
        default=0.0,
    )


def _hash_features(words: list[str], n_buckets: int) -> list[bool]:
    buckets = {zlib.crc32(word.encode()) % n_buckets for word in words}
    return [bucket in buckets for bucket in range(n_buckets)]
