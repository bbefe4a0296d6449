"""Batch subword tokenization using a byte-level BPE tokenizer file."""

import json
import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes of text per tokenization batch. Larger batches deduplicate more words but use more memory.
TOKENIZED_BYTES = 8 << 20

# Pattern that a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Longer words can cause a stack overflow in tiktoken's regex engine.
_LONG_WORD_BYTES = 100_000
_WORDS_AT_ONCE = 1 << 15


class SubwordTokenizer:
    """Produces the same ids as the ``tokenizers`` library with ``add_special_tokens=False``, several times faster.

    Each distinct word in a batch is tokenized once, using tiktoken with the same vocabulary. As in ``tokenizers``, a
    special token's literal string in the input is encoded as that token.
    """

    def __init__(self, path: str | None = None):
        """Load a local tokenizer file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "The tokenizer must be a byte-level BPE that leaves the text as it is."
            )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if not self._special:
            raise ValueError(
                "The tokenizer must have a special token, such as an end of text."
            )
        self.end_of_text = next(iter(self._special.values()))
        byte_by_char = _byte_alphabet()
        piece_by_id = {
            token_id: bytes(map(byte_by_char.get, token))
            for token, token_id in config["model"]["vocab"].items()
        }
        piece_by_id |= {
            token_id: name.encode() for name, token_id in self._special.items()
        }
        self.pieces = [piece_by_id[token_id] for token_id in range(len(piece_by_id))]
        self._sizes = np.array([len(piece) for piece in self.pieces], np.int32)

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the token count per text."""
        separator = self.pieces[self.end_of_text]
        joined = b"".join(
            text.decode(errors="replace").encode() + separator for text in texts
        )
        ids = np.concatenate(
            [
                chunk
                for words in _split_words(joined, 2 * TOKENIZED_BYTES)
                for chunk in self._runs(words)
            ]
        )
        end_positions = np.flatnonzero(ids == self.end_of_text)[
            np.cumsum([text.count(separator) + 1 for text in texts]) - 1
        ]
        ids[end_positions] = end_id
        return ids, np.diff(end_positions, prepend=-1)

    def _runs(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the words' token ids in chunks small enough to fit in the CPU cache."""
        encoded = words.dictionary_encode()
        _, offsets, content = encoded.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1)
        text = str(content[: offsets[-1]], "utf-8")
        if np.diff(offsets).max() > _LONG_WORD_BYTES:
            ids = np.array(
                self._general.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
        else:
            ids = self._fast.encode_to_numpy(text, allowed_special="all")
        token_offsets = np.cumsum(self._sizes.take(ids), dtype=np.int64).searchsorted(
            offsets, "right"
        )
        ids_by_word = pa.LargeListArray.from_arrays(token_offsets, ids)
        for start in range(0, len(words), _WORDS_AT_ONCE):
            yield ids_by_word.take(
                encoded.indices.slice(start, _WORDS_AT_ONCE)
            ).values.to_numpy()

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        special_ids = set(self._special.values())
        ranks = {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if token_id not in special_ids
        }
        return tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _split_words(text: bytes, chunk_bytes: int) -> list[pa.Array]:
    """Split text into words, grouped into chunks of about ``chunk_bytes`` bytes.

    Splits before each space that follows a visible one- or two-byte character. No token crosses such a boundary.
    """
    data = np.frombuffer(text, np.uint8)
    spaces = np.flatnonzero(data[2:] == 0x20)
    lead_byte = data.take(spaces)
    last_byte = data[1:].take(spaces)
    spaces = (
        spaces[
            (last_byte > 0x20)
            & ((last_byte < 0x7F) | ((lead_byte > 0xC2) & (lead_byte < 0xE0)))
        ]
        + 2
    )
    offsets = np.concatenate([[0], spaces, [len(data)]])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    chunk_bounds = np.unique(
        offsets.searchsorted([*range(0, len(data), chunk_bytes), len(data)])
    )
    return [words[start:end] for start, end in pairwise(chunk_bounds.tolist())]


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible bytes keep their code point; the rest are numbered from 256."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }
