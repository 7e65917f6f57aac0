"""Text encoding with the ``tokenizers`` library, cached so that each distinct word is tokenized only once."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from statloom.llm.arrays import RaggedArray, from_binary, is_space, prefix_sums
from statloom.llm.piece_cache import PieceCache, piece_keys

# Pieces that a byte-level pre-tokenizer never splits: Latin or Cyrillic letters with an optional leading space.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# This byte never occurs in valid UTF-8, so no token spans it.
SEPARATOR_BYTE = 0xFF
WORDS_PER_CALL = 32
# The ASCII characters between the space and the digits.
PUNCTUATION = "!\"#$%&'()*+,-./"
TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` with no padding or truncation.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split at those boundaries
    and the token ids of each piece are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.can_cut = _splits_at_word_boundaries(json.loads(definition))
        self.cache = PieceCache()

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text as uint32 values."""
        if not self.can_cut:
            return self._encode_texts(texts.to_binary())
        is_boundary = np.append(_token_boundary_mask(texts.values), True)
        is_boundary[texts.offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        if self.cache.is_full():
            self.cache = PieceCache()
        keys = piece_keys(texts.values, piece_offsets)
        entries = self.cache.find(keys)
        cache_misses = np.flatnonzero(entries == 0)
        uncached = (
            RaggedArray(texts.values, piece_offsets)
            .to_binary()
            .take(cache_misses)
            .dictionary_encode()
        )
        unique_indices = np.empty(len(uncached.dictionary), np.int64)
        inverse_indices = uncached.indices.to_numpy()
        unique_indices[inverse_indices] = cache_misses
        is_plain = pc.match_substring_regex(
            uncached.dictionary.view(pa.string()), PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        new_entries = np.empty_like(unique_indices)
        for mask, encode_fn in (
            (is_plain, self._encode_words),
            (~is_plain, self._encode_texts),
        ):
            first_entry = self.cache.add(
                keys[:, unique_indices[mask]],
                encode_fn(uncached.dictionary.filter(mask)),
            )
            new_entries[mask] = np.arange(first_entry, self.cache.count)
        entries[cache_misses] = new_entries[inverse_indices]
        ids = self.cache.ids_of(entries)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(piece_offsets, texts.offsets)]
        )

    def _encode_texts(self, texts: pa.Array) -> RaggedArray:
        strings = (text.decode(errors="replace") for text in texts.to_pylist())
        ids = pa.array(
            [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ],
            TOKEN_IDS_TYPE,
        )
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode plain words by calling the tokenizer's model directly on separator-delimited batches."""
        delimited = with_end_id(from_binary(words), SEPARATOR_BYTE)
        byte_level_text = (
            _bytes_to_unicode()[delimited.values].tobytes().decode("utf-16-le")
        )
        batch_offsets = [
            *delimited.offsets[:-1:WORDS_PER_CALL].tolist(),
            len(byte_level_text),
        ]
        token_batches = (
            self.tokenizer.model.tokenize(byte_level_text[start:end])
            for start, end in pairwise(batch_offsets)
        )
        ids = np.array(
            [token.id for batch in token_batches for token in batch], np.uint32
        )
        sep_indices = np.flatnonzero(
            ids == self.tokenizer.token_to_id(chr(SEPARATOR_BYTE))
        )
        return RaggedArray(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )


def with_end_id(ids: RaggedArray, end_id: int) -> RaggedArray:
    """Append ``end_id`` to each row of ids."""
    return RaggedArray(
        np.insert(ids.values, ids.offsets[1:], end_id), prefix_sums(ids.sizes + 1)
    )


def _bytes_to_unicode() -> np.ndarray:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to code points from U+0100 in order."""
    needs_remap = np.array(
        [code == 0x20 or not chr(code).isprintable() for code in range(256)]
    )
    return np.where(needs_remap, 255 + np.cumsum(needs_remap), np.arange(256)).astype(
        "<u2"
    )


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed to start a token.

    These are whitespace after a visible character, a letter after such whitespace if it is a line feed,
    and punctuation after a letter.
    """
    is_whitespace = is_space(data)
    is_boundary = np.zeros(len(data), bool)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_punctuation = data - np.uint8(ord(PUNCTUATION[0])) < len(PUNCTUATION)
    # In UTF-8, all non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    is_visible = data > 0x20
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_boundary[1:] = (
        is_whitespace[1:] & is_visible[:-1] | is_punctuation[1:] & is_letter[:-1]
    )
    is_boundary[1:] |= is_letter[1:] & (data[:-1] == ord("\n")) & is_boundary[:-1]
    return is_boundary


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or definition.get("normalizer")
            or any(map(model.get, unsupported_options))
        )
        and [token for token in model["vocab"] if chr(SEPARATOR_BYTE) in token]
        == [chr(SEPARATOR_BYTE)]
        and all(map(_is_within_single_piece, definition["added_tokens"]))
    )


def _is_within_single_piece(token: dict) -> bool:
    content = token["content"]
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        depends_on_context
        or content.isalpha()
        or any(char.isspace() or char in PUNCTUATION for char in content)
    )
