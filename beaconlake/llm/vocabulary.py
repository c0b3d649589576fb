"""A byte-level BPE vocabulary, and the rule that finds a last token.

The encoding of a word is the one token sequence in which no two neighbours would have been merged
across their border (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). So the last
token of a prefix follows from the last tokens of shorter prefixes, without replaying any merge.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

from beaconlake.llm.word_splitter import (
    WORD_PATTERN,
    LosslessSplitter,
    LowerCasingSplitter,
)

DEFAULT_FILE = "word_bpe_49k.json"
NO_TOKEN = -1
MAX_CACHE_ENTRIES = 400_000

# Normalizers for tokenizers with an end-of-word suffix: NFC, collapse whitespace, lowercase.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)

# The word-internal and word-final token ids for a byte sequence. Either may be None.
InnerAndFinal = tuple[int | None, int | None]


class Vocabulary:
    """A parsed tokenizer file, loaded once on the driver.

    Two tokenizer types are supported. One lowercases text, drops whitespace and adds an end-of-word
    suffix. The other is lossless: its tokens preserve the exact bytes of the input.

    `path` defaults to `word_bpe_49k.json` in the directory given by TOKENIZER_DIR.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_bpe(config) or not (
            _is_lossless(config) or _has_end_of_word_suffix(config)
        ):
            raise ValueError(f"{path} is not a lossless or lower-casing byte-level BPE")
        ids = config["model"]["vocab"]
        self.is_lossless = _is_lossless(config)
        self.word_end = config["model"]["end_of_word_suffix"] or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        splitter_cls = LosslessSplitter if self.is_lossless else LowerCasingSplitter
        self.splitter = splitter_cls(self.special_ids)

        id_to_token = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        self.parts = {
            ids[a + b]: (ids[a], ids[b]) for a, b in config["model"]["merges"]
        }
        in_merge_order = list(self.parts) == list(
            range(len(ids) - len(self.parts), len(ids))
        )
        if len(ids) - len(self.parts) != (256 if self.is_lossless else 2 * 256):
            raise ValueError(
                f"{path} must have a token for each byte at any place in a word"
            )
        if not in_merge_order or any(
            max(pair) > token for token, pair in self.parts.items()
        ):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")

    def bytes_of(self, token: int) -> bytes:
        """Decode a token id to the bytes of normalized text it represents."""
        token_str = self.tokens[token]
        if token_str in self.special_ids:
            return token_str.encode()
        return (
            token_str.removesuffix(self.word_end)
            .translate(_NON_PRINTABLE_BYTES)
            .encode("latin-1")
        )


class NextTokenCache(dict):
    """Lazy cache of the tokens that can follow a given token, keyed by their bytes."""

    __slots__ = ("token", "_answer")

    def __init__(self, token: int, loader: Callable[[int, bytes], InnerAndFinal]):
        self.token, self._answer = token, loader

    def __missing__(self, token_bytes: bytes) -> InnerAndFinal:
        next_tokens = self[token_bytes] = self._answer(self.token, token_bytes)
        return next_tokens


class LastTokenFinder:
    """Finds the last token of a word prefix. Each task builds its own instance.

    Let `last[i]` be the last inner token of `word[:i]`, or `NO_TOKEN` for i = 0. Then
    `after[last[start]][word[start:end]]` has an inner token for exactly one `start`, and a final
    token for exactly one `start`. `word[:end]` ends in the inner token if the word continues, and
    in the final token otherwise. Without an end-of-word suffix, every token is both inner and final.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._parts = vocabulary.parts
        self._merged = {pair: token for token, pair in vocabulary.parts.items()}
        self._inner: dict[bytes, int] = {}
        self._final = self._inner if vocabulary.is_lossless else {}
        for token in self._attainable(vocabulary):
            is_final = vocabulary.tokens[token].endswith(vocabulary.word_end)
            (self._final if is_final else self._inner)[
                vocabulary.bytes_of(token)
            ] = token

        loader = self._answer
        tokens = (*range(len(vocabulary.tokens)), NO_TOKEN)
        self.after = [NextTokenCache(token, loader) for token in tokens]
        self._answers = 0

    def _answer(self, left: int, token_bytes: bytes) -> InnerAndFinal:
        self._answers += 1
        if self._answers % MAX_CACHE_ENTRIES == 0:
            for cache in self.after:
                cache.clear()
        inner = self._inner.get(token_bytes)
        final = self._final.get(token_bytes)
        if left == NO_TOKEN:
            return inner, final
        return (
            inner if inner is not None and self._stay_apart(left, inner) else None,
            final if final is not None and self._stay_apart(left, final) else None,
        )

    def _attainable(self, vocabulary: Vocabulary) -> set[int]:
        """Return the non-special tokens BPE can produce; earlier merges may preempt the others."""
        known_ids = {
            token for token, token_str in enumerate(vocabulary.tokens) if token_str
        }
        reachable = known_ids - set(self._parts) - set(vocabulary.special_ids.values())
        for token, pair in self._parts.items():
            if reachable.issuperset(pair) and self._stay_apart(*pair, until=token):
                reachable.add(token)
        return reachable

    def _stay_apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Return True if no merge ranked before `until` crosses the boundary between two tokens.

        Token ids follow merge order. Repeatedly unmerging the later token visits every pair that was
        adjacent at the boundary. Merges of equal rank are applied left to right.
        """
        while self._merged.get((left, right), until) >= until:
            if max(left, right) not in self._parts:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False


def _is_plain_bpe(config: dict) -> bool:
    model = config["model"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[option] for token in config["added_tokens"] for option in options
        )
    )


def _is_lossless(config: dict) -> bool:
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        not config["model"]["end_of_word_suffix"]
        and config["normalizer"] is None
        and byte_level.items() <= (config["pre_tokenizer"] or {}).items()
        and (config["decoder"] or {}).get("type") == "ByteLevel"
    )


def _has_end_of_word_suffix(config: dict) -> bool:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        bool(config["model"]["end_of_word_suffix"])
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": WORD_PATTERN}
        and config["decoder"] is None
    )
