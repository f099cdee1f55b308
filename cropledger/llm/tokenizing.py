"""Batch encoding of texts into token ids using the ``tokenizers`` library."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cropledger.llm.arrays import (
    KeyGroups,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)
from cropledger.llm.words import Words, byte_class

_CACHE_SLOT_BITS = 22
_CACHE_POOL_SIZE = 12 * 1024**2
_WORDS_PER_CALL = 256
_LETTERS = byte_class(rb"[a-z]")
_MARKS = byte_class(rb"[!-/:-@\[-`{-~]")
_UPPERCASE_BYTES = byte_class(rb"[A-Z]")

# Normalizers that treat a word the same in isolation as in context, and leave a-z and punctuation unchanged.
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_WORDWISE_NORMALIZERS = [
    _LOWERCASE_NORMALIZER,
    *({"type": form} for form in ("NFC", "NFD", "NFKC", "NFKD")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Pre-tokenizers that drop whitespace. The regex one also splits letters from trailing punctuation.
_REGEX_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_PRE_TOKENIZERS = [
    _REGEX_PRE_TOKENIZER,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether the tokenizer config guarantees the same ids when a text is encoded word by word."""
    config = json.loads(tokenizer_json)
    normalizers, pre_tokenizers = _get_tokenizer_steps(config)
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and any(step in _WORDWISE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[1:]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not any(token["normalized"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )


class TextEncoder:
    """Encodes whole texts without special tokens. ``tokenizer_json`` is the content of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        # Import lazily: only token files need this optional dependency, and other operators must import without it.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count per text. Null texts have no tokens."""
        ids_per_text = [
            np.array(self._ids(text or ""), np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class CachedWordEncoder(TextEncoder):
    """Produces the same ids as :class:`TextEncoder` several times faster by caching them per word.

    The tokenizer must satisfy :func:`supports_wordwise_encoding`. Each word is encoded on a cache miss and
    looked up by hash afterwards. The cache has a fixed size: a new word evicts the entry in its slot, and
    the cache is reset when the id pool fills up. If the tokenizer also lowercases and splits off punctuation,
    ``Word``, ``word,`` and ``WORD!`` share one entry. Words containing only a-z are unaffected by
    normalization and pre-tokenization, so they are passed directly to the tokenizer's model.
    """

    def __init__(
        self,
        tokenizer_json: str,
        slot_bits: int = _CACHE_SLOT_BITS,
        pool_ids: int = _CACHE_POOL_SIZE,
    ):
        super().__init__(tokenizer_json)
        self._shift = 64 - slot_bits
        self._pool_ids = pool_ids
        self._hashes = np.zeros(2**slot_bits, np.uint64)
        self._starts, self._counts = np.zeros((2, 2**slot_bits), np.int32)
        self._pool = np.empty(pool_ids, np.uint32)
        self._used = 0
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        normalizers, pre_tokenizers = _get_tokenizer_steps(json.loads(tokenizer_json))
        self._may_fold = (
            _LOWERCASE_NORMALIZER in normalizers
            and _REGEX_PRE_TOKENIZER in pre_tokenizers
        )
        self._model = self._tokenizer.model
        self._keeps_plain_words = not any(
            token.isalpha() for token in self._added_tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > 0.9 * self._pool_ids:
            self._hashes[:], self._used = 0, 0
        words = Words(self._folded(texts) if self._may_fold else texts)
        hashes = words.hashes()
        slots = (hashes >> self._shift).view(np.int64)
        starts = self._starts[slots]
        counts = self._counts[slots]

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        miss_groups = KeyGroups(hashes[misses])
        new_indices = miss_groups.pick(misses)
        new_starts, new_counts = self._add_to_pool(
            words.spelled(new_indices).to_numpy(zero_copy_only=False)
        )
        starts[misses], counts[misses] = miss_groups.spread(
            new_starts
        ), miss_groups.spread(new_counts)
        new_indices = KeyGroups(slots[new_indices]).pick(new_indices)
        for table, values in (
            (self._hashes, hashes),
            (self._starts, starts),
            (self._counts, counts),
        ):
            table[slots[new_indices]] = values[new_indices]
        return self._pool[concat_ranges(starts, counts)], np.diff(
            lengths_to_offsets(counts)[words.firsts]
        )

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Lowercase A-Z and insert a space between a letter and any punctuation that follows it.

        Texts containing an added token are left unchanged. So is an uppercase letter followed by a non-ASCII
        character, which may be a combining accent that composes only with the lowercase letter.
        """
        content, offsets = unpack(texts, np.uint8)
        should_lower = np.frombuffer(
            content.tobytes().translate(_UPPERCASE_BYTES), np.uint8
        ).copy()
        should_lower[:-1] &= content[1:] < 0x80
        content, lowercased = content + (
            ord("a") - ord("A")
        ) * should_lower, pc.ascii_lower(texts)
        is_letter, is_punct = (
            np.frombuffer(content.tobytes().translate(table), bool)
            for table in (_LETTERS, _MARKS)
        )
        gaps = np.flatnonzero(is_letter[:-1] & is_punct[1:]) + 1
        folded = pack(
            np.insert(content, gaps, ord(" ")), offsets + np.searchsorted(gaps, offsets)
        ).view(pa.string())
        for token in self._added_tokens:
            folded = pc.if_else(
                pc.match_substring(lowercased, token.encode().lower()), texts, folded
            )
        return folded

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]

    def _add_to_pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_plain = (
            np.array([word.isalpha() and word.islower() for word in words], bool)
            & self._keeps_plain_words
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        ids_per_word = [self._model_ids(word.decode()) for word in words[plain_indices]]
        ids = list(chain.from_iterable(ids_per_word))
        counts = np.zeros(len(words), np.int64)
        counts[plain_indices] = [len(word_tokens) for word_tokens in ids_per_word]
        for batch_start in range(0, len(other_indices), _WORDS_PER_CALL):
            batch_indices = other_indices[batch_start : batch_start + _WORDS_PER_CALL]
            batch_words = (
                b" ".join(words[batch_indices]).decode(errors="replace").split(" ")
            )
            encoding = self._tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts[batch_indices] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch_words)
            )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        order = np.concatenate([plain_indices, other_indices])
        starts = np.empty_like(counts)
        starts[order] = start + lengths_to_offsets(counts[order])[:-1]
        return starts, counts


def _get_tokenizer_steps(config: dict) -> list[list[dict]]:
    """Return the ordered lists of normalizers and pre-tokenizers in a tokenizer config."""
    sections = (
        (config["normalizer"], "normalizers"),
        (config["pre_tokenizer"], "pretokenizers"),
    )
    return [
        section.get(sequence_key, [section]) if section else []
        for section, sequence_key in sections
    ]
