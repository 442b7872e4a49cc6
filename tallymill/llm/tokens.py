"""Batch tokenization of text into token IDs."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallymill.llm.batches import to_list_array, byte_view

# The word cache is cleared once it exceeds this many entries, to bound memory use per task.
_MAX_REMEMBERED = 1_000_000
_WORDS_PER_CALL = 2_000


def _byte_class(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTER = _byte_class(string.ascii_letters.encode())
_BLANK = _byte_class(b" \n")
_WORD_END = _byte_class(b" \n.,;:!?")
# UTF-8 leading bytes that never start a whitespace character.
_VISIBLE = _byte_class(
    (string.ascii_letters + string.digits).encode()
    + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def default_vocabulary() -> str:
    """Return the path of the byte-level BPE file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BatchEncoder:
    """A much faster batch encoder that produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the start of a word's leading space or across the end of a word.
    Texts are split at these boundaries, and each distinct word is tokenized once and cached. Other tokenizer
    types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(token.content.isascii() for token in added_tokens)
            and all(
                len(_pretokenize(pa.array([f"a{token.content}a"]))[0]) == 1
                for token in added_tokens
            )
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the n + 1 offsets that delimit the texts."""
        if not self._by_word:
            encode = self._tokenizer.encode
            ids = pa.array(
                [
                    encode(text, add_special_tokens=False).ids
                    for text in texts.to_pylist()
                ],
                self._ids.type,
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words, offsets = _pretokenize(texts)
        encoded = words.dictionary_encode()
        ids = self._look_up(encoded.dictionary).take(encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets]

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self._known) > _MAX_REMEMBERED:
            self._forget()
        word_idx = pc.index_in(self._known, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        new_ids = [
            self._tokenize(misses.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._known, self._ids = pa.concat_arrays(
            [self._known, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        (encoding,) = encode(
            [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return to_list_array(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), byte_view(words)[1], "right"
            ),
        )

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no token can cross. Return the words and the n + 1 offsets that delimit the texts."""
    data, offsets = byte_view(texts)
    raw = data.tobytes()
    is_letter, is_space, is_word_end, is_non_space = (
        np.frombuffer(raw.translate(byte_class), bool)
        for byte_class in (_LETTER, _BLANK, _WORD_END, _VISIBLE)
    )
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_word_end[1:]
    is_boundary[:-2] |= is_space[:-1] & is_non_space[1:]
    # The lookahead from a text's last byte reads into the next text, so it must not trigger a split.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw)
    )
    return words, np.searchsorted(boundaries, offsets)
