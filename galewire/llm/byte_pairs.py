"""Apply a byte-level BPE vocabulary to batches of text, for packing and chat formatting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from galewire.llm.batches import (
    dictionary_encode_words,
    list_array_from_offsets,
    sizes_to_offsets,
    gather_word_lists,
    utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Larger batches have a higher fraction of duplicate words, which are encoded only once.
ENCODE_BATCH_BYTES = 2**23

# The pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_PLAIN_WORD_BYTES = 256


def _unicode_to_bytes() -> dict[int, int]:
    """Map a vocabulary's escape code points (U+0100 onward) to bytes. Printable non-space bytes are not escaped."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


class BytePairEncoder:
    """Produces the same token ids as ``tokenizers`` for a tokenizer definition, at a tenth of the cost.

    Tokens never cross the boundary at a word's leading space, so each distinct word is encoded only once.
    Ordinary words go through ``tiktoken``'s faster merge loop with the same ranks. Unless ``special``
    is set, special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, special: bool):
        self._general = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = self._general.pre_tokenizer
        if (
            self._general.normalizer
            or not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                "The vocabulary must be a byte-level BPE without a normalizer or a prefix space."
            )
        self._general.encode_special_tokens = not special
        self._special = [
            token.content for token in self._general.get_added_tokens_decoder().values()
        ]
        byte_decoder = _unicode_to_bytes()
        vocab = self._general.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocab.items()
        }
        self._fast = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(self._general.get_vocab_size(), np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._special)]
        ] = False

    def _opens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_word_start = data == ord(" ")
        is_word_start[:-1] &= self._opens_word[data[1:]]
        is_word_start[offsets[offsets > 0] - 1] = False
        return is_word_start

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_buffers(words)
        ids = self._fast.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        ).astype(np.int32)
        return list_array_from_offsets(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        ids = [
            self._general.encode(word.decode(), add_special_tokens=False).ids
            for word in words.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        data, offsets = utf8_buffers(texts)
        words, word_indices, text_offsets = dictionary_encode_words(
            data, offsets, self._opens(data, offsets)
        )
        data, offsets = utf8_buffers(words)
        is_plain = self._opens(data, offsets)[offsets[:-1]] & (
            np.diff(offsets) <= _PLAIN_WORD_BYTES
        )
        for token in self._special:
            is_plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                self._encode_plain(words.filter(is_plain)),
                self._encode_any(words.filter(~is_plain)),
            ]
        )
        inverse_order = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return gather_word_lists(ids.take(inverse_order), word_indices, text_offsets)
