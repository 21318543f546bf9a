"""Per-worker caches in front of a tokenizer.

A text is cut at ASCII white space. No token of a vocabulary whose split
pattern excludes white space spans such a cut, so the pieces can be encoded
one by one and most of them are looked up instead.

Token ids are kept as bytes, four for each (unsigned, little-endian): a list of
numbers takes several times the memory, and every Python worker has its own caches.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from struct import pack
from typing import Any

import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Longer pieces are rare, so they are encoded each time and not kept.
LONGEST_KEPT = 64

# A vocabulary that declares this treatment of text cuts a piece into words, single
# digits and runs of symbols, which its BPE model encodes one by one.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
# The same for visible ASCII and the accented letters up to U+00FF: each is one
# code point, in composed form, and has one lower-case letter.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def default_tokenizer() -> str:
    """The vocabulary file that the environment's tokenizer folder offers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_definition(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def packed_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class RecentCache(dict):
    """What ``make`` gives for each key, computed on first use.

    When ``capacity`` entries have gathered they become the older ones, and the
    older ones before them are forgotten unless they were used since. So at most
    twice the capacity is held, and what is in steady use is not computed again.
    ``fixed`` entries are always there and do not count.
    """

    def __init__(self, capacity: int, fixed: dict | None = None):
        super().__init__(fixed or {})
        self.fixed = fixed or {}
        self.capacity = capacity + len(self.fixed)
        self.older: dict = {}

    def make(self, key: Any) -> Any:
        raise NotImplementedError

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_KEPT:
            if len(self) >= self.capacity:
                self.older = dict(self)
                self.clear()
                self.update(self.fixed)
            self[key] = value
        return value


class PartEncoder(RecentCache):
    """Ids of each word, digit or run of symbols, from the BPE model alone."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = 170_000):
        super().__init__(capacity)
        self.tokenize = tokenizer.model.tokenize
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x100)}
        self.packed = [packed_ids([i]) for i in range(max(tokenizer.get_vocab().values()) + 1)]

    def make(self, part: str) -> bytes:
        packed = self.packed
        return b"".join([packed[token.id] for token in self.tokenize(part if part.isascii() else part.translate(self.written))])


def _splits_plainly(definition: dict) -> bool:
    """Whether a vocabulary treats text as ``_PARTS`` does."""
    steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    return (
        (definition.get("normalizer") or {}).get("normalizers") == _NORMALIZERS
        and [step.get("type") for step in steps] == ["Split", "ByteLevel"]
        and steps[0].get("pattern") == {"Regex": _SPLIT}
        and (steps[1].get("add_prefix_space"), steps[1].get("use_regex")) == (False, False)
    )


class PieceCache(RecentCache):
    """What ``measure`` gives for the token ids of each piece of text, encoded on first use.

    Memory is bounded whatever the vocabulary of the texts.
    """

    def __init__(
        self,
        definition: str,
        measure: Callable[[bytes], Any],
        fixed: dict[bytes, Any] | None = None,
        capacity: int = 340_000,
    ):
        super().__init__(capacity, fixed)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.measure = measure
        declared = json.loads(definition)
        added = [re.escape(token["content"]) for token in declared.get("added_tokens") or []]
        self.find_added = re.compile("|".join(added) or "(?!)").search
        self.parts = PartEncoder(self.tokenizer) if _splits_plainly(declared) else None

    def encode(self, text: str) -> bytes:
        """The token ids of a piece without white space."""
        if self.parts is not None and _PLAIN.fullmatch(text) and not self.find_added(text):
            return b"".join([self.parts[part] for part in _PARTS.findall(text.lower())])
        return packed_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def make(self, piece: bytes) -> Any:
        return self.measure(self.encode(piece.decode("utf-8", "replace")))


def count_ids(ids: bytes) -> int:
    return len(ids) // 4


_shared: dict[str, PieceCache] = {}


def worker_cache(key: str, make: Callable[[], PieceCache]) -> PieceCache:
    """The cache that this Python worker keeps between tasks; one at a time."""
    if key not in _shared:
        _shared.clear()
        _shared[key] = make()
    return _shared[key]


def texts_as_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 texts, one by one; a null is an empty text."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
