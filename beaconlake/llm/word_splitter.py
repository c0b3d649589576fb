"""BPE pre-tokenization: special tokens, normalization, and splitting into chunks and words.

A chunk is a substring that splits into the same words regardless of context, so it can be cached.
"""

import re
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

# Word patterns for the two supported tokenizer types: contractions, letters, digits or symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOSSLESS_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}

# Characters with the Unicode White_Space property, excluding the ASCII space.
_OTHER_SPACES = (
    r"\t-\r\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Below this, all Unicode versions in use agree on letters, digits and case, and NFC is a no-op.
_END_OF_LATIN = chr(0x250)
_INVALID_UTF8_BYTE = b"\xff"


class WordSplitter(ABC):
    """Normalizes and splits text to match the `tokenizers` library.

    Latin text is handled directly. Other scripts are delegated to `tokenizers`, whose Unicode
    version may differ from Python's.
    """

    # Fast check that a chunk is one normalized word. Allows false negatives, never false positives.
    is_plain_word: Callable[[str], object]

    def __init__(self, pattern: str, special_tokens: Iterable[str]):
        self._pattern = regex.compile(pattern)
        self._library_split = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @abstractmethod
    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks, preserving order. Chunks may be empty."""

    @abstractmethod
    def words(self, text: str) -> list[str]:
        """Split text containing no special tokens into the words that BPE encodes independently."""

    def around_special_tokens(self, text: str) -> list[str]:
        """Split on special tokens, with ordinary text at even indices and tokens at odd indices."""
        return self._special.split(text)

    def composed(self, text: str) -> str:
        """Apply the tokenizer's Unicode composition, if any."""
        return text

    def _library_words(self, normalized: str) -> list[str]:
        return [word for word, _ in self._library_split.pre_tokenize_str(normalized)]


class LowerCasingSplitter(WordSplitter):
    """Applies NFC normalization, lowercases text and drops whitespace."""

    is_plain_word = re.compile("[a-zß-öø-ÿ]+").fullmatch

    def __init__(self, special_tokens: Iterable[str]):
        super().__init__(WORD_PATTERN, special_tokens)
        self._composer = normalizers.NFC()
        self._lower_caser = normalizers.Lowercase()

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split on each whitespace character. Consecutive whitespace produces empty chunks."""
        return pc.split_pattern(
            pc.replace_substring_regex(texts, f"[{_OTHER_SPACES}]", " "), " "
        )

    def words(self, text: str) -> list[str]:
        if _is_latin(text):
            return self._pattern.findall(text.lower())
        nfc_text = self._composer.normalize_str(text)
        return self._library_words(self._lower_caser.normalize_str(nfc_text))

    def composed(self, text: str) -> str:
        """Apply NFC normalization, leaving special tokens intact."""
        if unicodedata.is_normalized("NFC", text):
            return text
        parts = self.around_special_tokens(text)
        parts[::2] = map(self._composer.normalize_str, parts[::2])
        return "".join(parts)


class LosslessSplitter(WordSplitter):
    """Splits without normalizing. A space attaches to the next word; other whitespace forms words."""

    is_plain_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
    _spaces = regex.compile(r"\s*")

    def __init__(self, special_tokens: Iterable[str]):
        super().__init__(LOSSLESS_PATTERN, special_tokens)

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split before each run of whitespace."""
        delimited = pc.replace_substring_regex(
            texts, f"[ {_OTHER_SPACES}]+", _INVALID_UTF8_BYTE + rb"\0"
        )
        return pc.split_pattern(delimited, _INVALID_UTF8_BYTE)

    def words(self, text: str) -> list[str]:
        if _is_latin(text):
            return self._pattern.findall(text)
        return self._library_words(text)

    def indent(self, chunk: str) -> str:
        """Return the chunk's leading whitespace."""
        return self._spaces.match(chunk)[0]


def _is_latin(text: str) -> bool:
    return text.isascii() or max(text) < _END_OF_LATIN
