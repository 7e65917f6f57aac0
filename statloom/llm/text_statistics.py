"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from statloom.llm.arrays import (
    RaggedArray,
    hash_spans,
    is_space,
    split_texts,
    iter_text_slices,
)
from statloom.llm.shingles import distinct, shingle_hashes


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


BYTE_CLASSES = {
    "lower": _byte_mask(string.ascii_lowercase),
    "upper": _byte_mask(string.ascii_uppercase),
    "digit": _byte_mask(string.digits),
    "stop": _byte_mask(".,;:"),
    "shout": _byte_mask("!?"),
    "symbol": _byte_mask(string.punctuation) & ~_byte_mask(".,;:!?"),
    "wide": np.arange(256) >= 0x80,
}
SHORT_WORD = 3
LONG_WORD = 20
SHORT_LINE = 30
PHRASE_WORDS = 4


def compute_text_statistics(column: pa.Array) -> np.ndarray:
    """Compute one row of statistics per text. Null or empty texts produce all zeros."""
    return np.vstack(
        [
            np.column_stack([*_compute_statistics(texts).values()])
            for _, texts in iter_text_slices(column)
        ]
    ).astype("f4")


def _compute_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    return _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)


def _byte_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    frequencies = _byte_frequencies(texts)
    entropy = -(
        frequencies
        * np.log2(frequencies, out=np.zeros_like(frequencies), where=frequencies > 0)
    ).sum(axis=1)
    return {"bytes": texts.sizes, "entropy": entropy} | _byte_class_ratios(
        "bytes", frequencies
    )


def _word_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    data = texts.values
    starts, ends = split_texts(texts, is_space(data))
    words = RaggedArray(hash_spans(data, starts.values, ends), starts.offsets)
    lengths = ends - starts.values
    n_words = np.maximum(words.sizes, 1)
    matches_previous = words.values == np.roll(words.values, 1)
    matches_previous[words.offsets[:-1][words.sizes > 0]] = False
    mean_length = words.sums(lengths) / n_words
    return {
        "words": words.sizes,
        "word_length": mean_length,
        "word_length_variance": words.sums(lengths**2) / n_words - mean_length**2,
        "short_words": words.sums(lengths <= SHORT_WORD) / n_words,
        "long_words": words.sums(lengths >= LONG_WORD) / n_words,
        "capitalised_words": words.sums(BYTE_CLASSES["upper"][data[starts.values]])
        / n_words,
        "echoed_words": words.sums(matches_previous) / n_words,
        "repeated_words": _duplicate_ratio(words),
        "repeated_phrases": _duplicate_ratio(shingle_hashes(words, PHRASE_WORDS)),
    } | _byte_class_ratios(
        "word_ends", _byte_frequencies(RaggedArray(data[ends - 1], words.offsets))
    )


def _line_statistics(texts: RaggedArray) -> dict[str, np.ndarray]:
    data = texts.values
    starts, ends = split_texts(texts, (data == ord("\n")) | (data == ord("\r")))
    lines = RaggedArray(hash_spans(data, starts.values, ends), starts.offsets)
    lengths = ends - starts.values
    n_lines = np.maximum(lines.sizes, 1)
    return {
        "line_length": lines.sums(lengths) / n_lines,
        "short_lines": lines.sums(lengths <= SHORT_LINE) / n_lines,
        "finished_lines": lines.sums(data[ends - 1] == ord(".")) / n_lines,
        "repeated_lines": _duplicate_ratio(lines),
    }


def _byte_frequencies(rows: RaggedArray) -> np.ndarray:
    n_rows = len(rows.sizes)
    counts = np.bincount(
        np.repeat(np.arange(n_rows) * 256, rows.sizes) + rows.values,
        minlength=n_rows * 256,
    )
    return counts.reshape(n_rows, 256) / np.maximum(rows.sizes, 1)[:, None]


def _byte_class_ratios(suffix: str, frequencies: np.ndarray) -> dict[str, np.ndarray]:
    return {
        f"{name}_{suffix}": frequencies[:, mask].sum(axis=1)
        for name, mask in BYTE_CLASSES.items()
    }


def _duplicate_ratio(rows: RaggedArray) -> np.ndarray:
    return (rows.sizes - distinct(rows).sizes) / np.maximum(rows.sizes, 1)
