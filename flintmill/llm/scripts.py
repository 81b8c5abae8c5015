"""Split texts into single-script words and extract hashed features from them."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flintmill.llm.arrays import lengths_to_offsets, find_run_bounds, splitmix64

# Unicode blocks of widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER, _MARK, _OTHER_SCRIPT = range(3)
N_SCRIPTS = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)
N_FEATURES = 2**18
_CODE_POINT_BITS = 21


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID, with reserved IDs for marks and non-letters."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    table = np.full(len(categories), _OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[categories != "L"] = _NO_LETTER
    table[categories == "M"] = _MARK
    return table


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, in order, and their vocabulary of distinct lowercased forms."""

    # Per word: its text index, its code point range within that text, and its vocabulary index.
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spelling: np.ndarray
    # Per vocabulary entry: its script ID, its letter count, and one hashed whole-word feature.
    script: np.ndarray
    n_letters: np.ndarray
    word_features: np.ndarray
    # Per letter of each vocabulary entry: hashed character unigram, bigram and trigram features.
    letter_features: list[np.ndarray]


def _extract_features(
    letters: np.ndarray, n_letters: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    offsets = lengths_to_offsets(n_letters)
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    prev_letters[offsets[:-1]] = next_letters[offsets[1:] - 1] = ord(" ")
    bigrams = prev_letters << _CODE_POINT_BITS | letters
    ngram_hashes = [
        splitmix64(ngrams)
        for ngrams in (letters, bigrams, bigrams << _CODE_POINT_BITS | next_letters)
    ]
    word_hashes = splitmix64(np.add.reduceat(ngram_hashes[-1], offsets[:-1]))
    word_hashes, *ngram_hashes = (
        (hashes % N_FEATURES).astype(np.int32)
        for hashes in (word_hashes, *ngram_hashes)
    )
    return word_hashes, ngram_hashes


def split_words(texts: pa.Array, scripts: np.ndarray) -> WordBatch:
    """Split texts into runs of same-script letters. Combining marks attach to the preceding letter."""
    lowercased = pc.utf8_lower(texts)
    utf32_bytes = "".join(f" {text}" for text in lowercased.to_pylist()).encode(
        "utf-32-le"
    )
    text_starts = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1) + 1
    script_ids = scripts.take(np.frombuffer(utf32_bytes, "<u4"))

    mark_positions = np.flatnonzero(script_ids == _MARK)
    first, last = find_run_bounds(mark_positions - np.arange(len(mark_positions)))
    script_ids[mark_positions] = np.repeat(
        script_ids[mark_positions[first] - 1], last - first + 1
    )

    first, last = find_run_bounds(script_ids)
    byte_offsets = pa.py_buffer(np.append(first, len(script_ids)) * 4)
    runs = pa.Array.from_buffers(
        pa.large_binary(), len(first), [None, byte_offsets, pa.py_buffer(utf32_bytes)]
    )
    is_word = script_ids[first] != _NO_LETTER
    first, last = first[is_word], last[is_word]
    encoded_words = runs.filter(is_word).dictionary_encode()
    n_letters = pc.binary_length(encoded_words.dictionary).to_numpy() // 4
    letters = np.frombuffer(
        encoded_words.dictionary.buffers()[2], "<u4", n_letters.sum()
    )
    word_features, letter_features = _extract_features(
        letters.astype(np.uint64), n_letters
    )

    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(first, text_starts))
    )
    return WordBatch(
        text=text_indices,
        start=first - text_starts[text_indices],
        end=last + 1 - text_starts[text_indices],
        spelling=encoded_words.indices.to_numpy(),
        script=scripts.take(letters[lengths_to_offsets(n_letters)[:-1]]),
        n_letters=n_letters,
        word_features=word_features,
        letter_features=letter_features,
    )
