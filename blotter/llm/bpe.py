"""Byte-level BPE encoding using dynamic programming over prefixes, and the corresponding decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that the
pair's bytes alone would encode to those same two tokens. Every prefix of a text therefore has exactly one valid last
token. An Aho-Corasick automaton lists the tokens that are suffixes of the prefix, and the valid one is compatible with
the last token of the preceding prefix. Backtracking from the end yields the token ids without replaying any merges.
"""

import json
import weakref
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from blotter.functions.columns import ColumnLike, column
from blotter.llm.batches import SLICE_BYTES, map_column, sanitize_text
from blotter.llm.ragged import binary_array, list_items, chunk_by_size, string_bytes

# Letters and numbers added after Unicode 16, which the tokenizers library still treats as unassigned.
_AFTER_UNICODE_16 = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
_LETTER, _NUMBER = (rf"[\p{{{category}}}--[{_AFTER_UNICODE_16}]]" for category in "LN")

# The byte-level pre-tokenization pattern. Tokens never span the pieces it produces.
PRETOKENIZE_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)

# Bytes that a vocabulary file stores as is. All others are mapped to code points starting at U+0100.
_VISIBLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHE_KEY_BYTES = 48


class Tokenizer:
    """A pretrained byte-level BPE vocabulary, loaded from the tokenizers library's JSON format.

    Only the driver reads the file. The lookup tables (a few megabytes) are serialized with the tasks.
    """

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        escaped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = {256 + index: byte for index, byte in enumerate(escaped_bytes)}
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_bytes = {
            token: name.translate(byte_decoder).encode("latin-1")
            for name, token in vocabulary.items()
        }
        token_bytes |= {
            token: content.encode() for content, token in self.added.items()
        }
        self.spellings = [
            token_bytes.get(token, b"") for token in range(max(token_bytes) + 1)
        ]

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self.ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        # Map each token that can appear in an encoding to the merge that produces it: (rank, left id, right id).
        self.origins = {
            token: (-1, token, token)
            for name, token in vocabulary.items()
            if len(name) == 1
        }
        if len(self.origins) != 256:
            raise ValueError("The vocabulary must have a token for every byte.")
        for rank, (left, right) in enumerate(merges):
            pair_ids = vocabulary[left], vocabulary[right]
            if all(
                token in self.origins for token in pair_ids
            ) and not self._merges_across(*pair_ids):
                self.origins[vocabulary[left + right]] = (rank, *pair_ids)

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self.origins:
            self.automaton.add_word(self.spellings[token].decode("latin-1"), token)
        self.automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to those same two tokens."""
        return (left, right) not in self.ranks and not self._merges_across(left, right)

    def _merges_across(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, and return whether a merge across it takes priority."""
        while True:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                right, rank_limit = right_start, right_rank + 1
            else:
                return False
            if self.ranks.get((left, right), rank_limit) < rank_limit:
                return True


def _require_plain_byte_level(spec: dict) -> None:
    """Raise ValueError if the tokenizer uses unsupported options that would change its token ids."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        spec["normalizer"] or pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only byte-level BPE without a normaliser, affixes, dropout or stripping is supported."
        )


class _ShortKeyCache(dict):
    """Memoizes a function for short byte strings, evicting all entries when full."""

    def __init__(self, compute: Callable[[bytes], bytes]) -> None:
        self.compute = compute

    def __missing__(self, key: bytes) -> bytes:
        value = self.compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_BYTES:
            self[key] = value
        return value


class Encoder:
    """Encodes batches of texts within one task, caching encoded pieces and token compatibility checks."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._suffix_matches = tokenizer.automaton.iter
        self._sizes = [len(token_bytes) for token_bytes in tokenizer.spellings]
        self._compatible = lru_cache(_MAX_CACHE_ENTRIES)(tokenizer.compatible)
        # Bound methods would create a reference cycle, keeping finished tasks' caches alive in a reused worker.
        self._pieces = _ShortKeyCache(
            partial(Encoder._encode_piece, weakref.proxy(self))
        )
        self._chunks = _ShortKeyCache(
            partial(Encoder._encode_chunk, weakref.proxy(self))
        )
        self._added = {
            content: array("i", [token]).tobytes()
            for content, token in tokenizer.added.items()
        }
        self._added_is_word = any(
            regex.fullmatch(" ?[A-Za-z]*", content) for content in self._added
        )
        added_patterns = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._split_at_added = regex.compile(
            f"({'|'.join(added_patterns) or '(?!)'})"
        ).split
        added_lead_bytes = [
            word[0] for content in self._added for word in content.encode().split()
        ]
        self._opens_chunk = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
        )
        if any(content.endswith(" ") for content in self._added):
            self._opens_chunk[:] = False
        self._closes_word = (np.arange(256) < 128) & ~_IS_ASCII_LETTER
        self._closes_word[list("".join(self._added).encode())] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text.

        Except around added tokens, a piece always starts at a space followed by a non-whitespace character, and ends
        where an ASCII letter is followed by an ASCII non-letter. Texts are split into chunks at these boundaries, and
        only distinct chunks are encoded.
        """
        data, offsets = string_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_chunk[data[1:]]
        is_boundary[1:-1] |= _IS_ASCII_LETTER[data[:-1]] & self._closes_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            [self._chunks[chunk] for chunk in chunks.dictionary.to_numpy(False)],
            pa.large_binary(),
        )
        packed, byte_offsets = string_bytes(encoded.take(chunks.indices))
        return pa.ListArray.from_arrays(
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
            packed.view(np.int32),
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if not self._added_is_word and chunk.removeprefix(b" ").isalpha():
            return self._encode_piece(chunk)
        encoded = []
        for part in self._split_at_added(chunk.decode()):
            if part in self._added:
                encoded.append(self._added[part])
            else:
                encoded += [
                    self._pieces[piece.encode()]
                    for piece in PRETOKENIZE_PATTERN.findall(part)
                ]
        return b"".join(encoded)

    def _encode_piece(self, piece: bytes) -> bytes:
        """Encode a piece by finding the last token of every prefix, then backtracking from the end."""
        sizes, compatible = self._sizes, self._compatible
        last_tokens: list[int] = []
        position = -1
        for end, token in self._suffix_matches(piece.decode("latin-1")):
            if end > position and (
                (prev_end := end - sizes[token]) < 0
                or compatible(last_tokens[prev_end], token)
            ):
                last_tokens.append(token)
                position = end
        ids = array("i")
        while position >= 0:
            ids.append(token := last_tokens[position])
            position -= sizes[token]
        ids.reverse()
        return ids.tobytes()


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each document and return the `keep` columns (all by default) plus `token_ids`.

    An existing `token_ids` column is replaced. No special tokens are inserted and nothing is truncated or padded.
    An added token that appears in the text is encoded as its own id. Null or empty text yields no ids, and duplicate
    rows are preserved. Runs in time linear in the text length and requires no shuffle.
    """
    encoder = None

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        nonlocal encoder
        encoder = encoder or Encoder(tokenizer)
        return [encoder.encode(texts)]

    return map_column(
        docs,
        sanitize_text(text),
        encode_batch,
        "token_ids array<int>",
        keep,
        made_from=text,
    )


def decode(token_ids: ColumnLike, tokenizer: Tokenizer) -> Column:
    """Decode a column of token id arrays to text, including added tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes = pa.array([*tokenizer.spellings, b""], pa.large_binary())
    unknown_id = len(token_bytes) - 1

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = []
        for rows in chunk_by_size(np.diff(list_items(id_lists)[1]), SLICE_BYTES):
            items, offsets = list_items(id_lists[rows])
            ids = items.fill_null(unknown_id).to_numpy()
            data, ends = string_bytes(
                token_bytes.take(
                    np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                )
            )
            raw_texts = binary_array(data, ends[offsets]).to_pylist()
            texts.append(
                pa.array(
                    [raw.decode(errors="replace") for raw in raw_texts], pa.string()
                )
            )
        return pa.concat_arrays(texts)

    return decode_batch(column(token_ids))
