"""Batch tokenization with a ``tokenizers`` file, encoding each distinct word once per batch.

A byte-level tokenizer never merges across the start of a space that precedes a visible character.
Texts are split at these boundaries, each distinct chunk is tokenized once, and the token ids are
reassembled. The output matches ``Tokenizer.encode(text, add_special_tokens=False)``. For other
tokenizer types, each text is a single chunk.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm.batches import get_bytes_and_offsets, slice_by_size

_SLICE_BYTES = 2**20
_ENCODING_BYTES = 2**14
_SPACE = ord(" ")

# UTF-8 lead bytes of all control and whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class BatchEncoder:
    def __init__(self, tokenizer_json: str):
        """Initialize the encoder from the JSON contents of a tokenizer file."""
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.starts_word = np.zeros(256, bool)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if self._is_plain_byte_level() and not any(
            t.rstrip or " " in t.content for t in added_tokens
        ):
            self.starts_word[:] = True
            self.starts_word[
                [
                    *_WHITESPACE_LEAD_BYTES,
                    *(t.content.encode()[0] for t in added_tokens),
                ]
            ] = False
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids for each text. Texts must not be null."""
        chunks, first_chunks_by_slice = zip(
            *(self._cut(texts[r]) for r in slice_by_size(texts, _SLICE_BYTES))
        )
        dict_arrays = pa.chunked_array(chunks).dictionary_encode().chunks
        id_lists, list_indices = self._encode_distinct(dict_arrays[-1].dictionary)
        for dict_array, first_chunks in zip(dict_arrays, first_chunks_by_slice):
            token_ids = id_lists.take(list_indices[dict_array.indices.to_numpy()])
            text_starts = token_ids.offsets.to_numpy()[first_chunks]
            yield from np.split(token_ids.values.to_numpy(), text_starts[1:])

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        return (
            self.tokenizer.normalizer is None
            and required_settings.items() <= settings.items()
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts and return a flat array of chunks with the index of each text's first chunk."""
        data, offsets = get_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (data[:-1] == _SPACE) & self.starts_word[data[1:]]
        is_split[offsets] = is_split[offsets - 1] = False
        split_offsets = np.flatnonzero(is_split)
        insert_indices = np.searchsorted(split_offsets, offsets)
        bounds = np.insert(split_offsets, insert_indices, offsets).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        return chunks, insert_indices[:-1] + np.arange(len(texts))

    def _encode_distinct(self, chunks: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return token id lists and the index of each chunk's list. Words are encoded in batches."""
        data, offsets = get_bytes_and_offsets(chunks)
        data, starts = np.pad(data, (0, 2)), offsets[:-1]
        is_word = (np.diff(offsets) > 1) & (data[starts] == _SPACE)
        is_word &= self.starts_word[data[starts + 1]]
        non_word_ids = [self._ids(chunk.as_py()) for chunk in chunks.filter(~is_word)]
        id_lists = [pa.array(non_word_ids, pa.list_(pa.uint32()))]
        words = chunks.filter(is_word)
        for row_slice in slice_by_size(words, _ENCODING_BYTES):
            word_bytes, bounds = get_bytes_and_offsets(words[row_slice])
            ids = self._ids(word_bytes.tobytes().decode())
            token_offsets = np.searchsorted(
                np.cumsum(self.token_bytes[ids]), bounds, side="right"
            )
            id_lists.append(
                pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
            )
        list_indices = (
            np.where(
                is_word, len(non_word_ids) + np.cumsum(is_word), np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays(id_lists), list_indices

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)
