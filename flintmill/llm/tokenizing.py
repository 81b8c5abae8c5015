"""Text-to-token-id encoding using a vocabulary file from the `tokenizers` library."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

# Token ids are serialized as binary values of packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORD_SEPARATOR = "\n"
_WORDS_PER_CALL = 200
_MAX_CACHED_WORDS = 700_000
_WHITESPACE_TEST_TEXT = " It's  one,\tand\r\n2 moré words!\n\n"


class Encoder:
    """Encodes texts to the same ids as the tokenizer with `add_special_tokens=False`.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded only once, which is many times faster, and the first
    `_MAX_CACHED_WORDS` distinct words are cached across calls.
    """

    def __init__(self, vocabulary_file: str):
        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _WHITESPACE_TEST_TEXT.split()]
        )
        self._drops_white_space = np.array_equal(
            self._ids(_WHITESPACE_TEST_TEXT), per_word_ids
        )
        if self._drops_white_space:
            # No word contains this token, so it marks word boundaries when encoding in batches.
            self._tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        if not self._drops_white_space:
            return pa.array(
                [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        new_batches = batched(
            dict_encoded.dictionary[n_cached:].to_numpy(False), _WORDS_PER_CALL
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, new_batches)]
        )
        self._words = dict_encoded.dictionary[:_MAX_CACHED_WORDS]
        self._word_ids = word_ids[:_MAX_CACHED_WORDS]
        ordered_ids = word_ids.take(dict_encoded.indices[n_cached:])
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ordered_ids), b"")

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    def _encode_words(self, words: tuple[str, ...]) -> pa.BinaryArray:
        ids = self._ids(_WORD_SEPARATOR.join(["", *words, ""]))
        boundaries = np.flatnonzero(ids == self._tokenizer.token_to_id(_WORD_SEPARATOR))
        offsets = ((boundaries - np.arange(len(boundaries))) * ID_TYPE.itemsize).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, boundaries)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)
