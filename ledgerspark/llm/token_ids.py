"""Batch encoding of texts to token ids. The model encodes each distinct pre-token only once."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from ledgerspark.llm import pretokens
from ledgerspark.llm.arrays import as_binary, get_bytes_and_offsets, lengths_to_offsets
from ledgerspark.llm.tasks import blocks

_PIECE_BYTES_PER_CALL = 1 << 15


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        self._splitter = pretokens.Splitter(definition)
        tokenizer = self._splitter.tokenizer
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")

        vocabulary = tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        word_suffix = tokenizer.model.end_of_word_suffix or ""
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(token.removesuffix(word_suffix))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        encoded = pretokens.map_chunks(
            texts, lambda chunks: self._splitter.map_pieces(chunks, self._piece_ids)
        )
        data, offsets = get_bytes_and_offsets(encoded)
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        added = self._splitter.added_tokens
        added_ids = as_binary(
            np.array([*added.values()], self.id_type), np.arange(len(added) + 1)
        )
        matched_added_ids = added_ids.take(
            pc.index_in(pieces, pa.array(added, pa.large_binary()))
        )
        bpe_ids = [
            self._merged(pieces[block])
            for block in blocks(pieces, _PIECE_BYTES_PER_CALL)
        ]
        return pc.coalesce(matched_added_ids, pa.concat_arrays(bpe_ids))

    def _merged(self, pieces: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(pieces)
        symbols = np.insert(pretokens.BYTE_SYMBOLS[data], offsets[1:-1], ord(" "))
        joined_text = symbols.astype("<u4").tobytes().decode("utf-32-le")
        ids = np.array(
            self._model.encode_batch_fast([joined_text])[0].ids, self.id_type
        )
        return as_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker."""
    return Encoder(definition)
