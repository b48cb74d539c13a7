"""Tokenize texts with a `tokenizers` file, caching results to avoid re-encoding repeated words.

Tokenizers that split on whitespace and punctuation encode a word the same way regardless of context. Texts are
therefore split at boundaries that no token can span, and each worker keeps a bounded cache of token ids per piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchmart.llm.text import lengths_to_offsets, batch_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Operators exchange a text's token ids as one binary value of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

REMEMBERED_PIECES = 650_000
MAX_CACHED_PIECE_BYTES = 48
_BATCH_CHARACTERS = 2 * 1024 * 1024
_PIECES_PER_CALL = 256

# Cached pieces take a quarter of the memory in an Arrow table that they would as Python objects.
_ENCODED_PIECES_SCHEMA = pa.schema(
    [("piece", pa.large_binary()), ("ids", pa.large_binary())]
)
_MAX_CHUNKS = 64

# If piecewise and whole-text encoding agree on these texts, assume the tokenizer never merges across split points.
_PROBE_TEXTS = (
    "It's one of the 12 345 words, isn't it?  Yes... (no!) a.m. x;y\n\nNew York \n in\tthe end.\nOK",
    " élan   Привет мир \r\n你好 世界, ΟΔΟΣ. é ́a ",
)


def _build_byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SEPARATOR = _build_byte_mask(b" \n")
_LETTER = _build_byte_mask(
    bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1))
)
_PUNCTUATION = _build_byte_mask(b".,!?;:")
# Leading bytes of non-whitespace characters. In UTF-8, only C2, E1, E2 and E3 can start non-ASCII whitespace.
# "<" is excluded because it may start a special token, before which whitespace is split as at the end of a text.
_VISIBLE = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]).replace(
        b"<", b""
    )
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder of the tokenizers, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _ENCODED_PIECES_SCHEMA.empty_table()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = [
            *_PROBE_TEXTS,
            *(f"a\n\n{token} b {token}." for token in added_tokens),
        ]
        self.in_pieces = self._by_pieces(probe_texts) == self._whole(probe_texts)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        encode_fn = self._by_pieces if self.in_pieces else self._whole
        return [
            ids
            for batch_slice in batch_slices(texts, _BATCH_CHARACTERS)
            for ids in encode_fn(texts[batch_slice])
        ]

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _by_pieces(self, texts: Sequence[str]) -> list[bytes]:
        utf8_texts = [text.encode() for text in texts]
        content = b"".join(utf8_texts)
        text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
        split_offsets = _find_split_offsets(
            np.frombuffer(content, np.uint8), text_offsets
        )
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(content)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        ).dictionary_encode()
        _, piece_id_offsets, ids = (
            self._look_up(pieces.dictionary).take(pieces.indices).buffers()
        )
        text_id_offsets = np.frombuffer(piece_id_offsets, np.int64)[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return [
            ids[start:end].to_pybytes()
            for start, end in pairwise(text_id_offsets.tolist())
        ]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        cache_hits = self._known.filter(pc.is_in(self._known["piece"], pieces))
        cache_misses = pieces.filter(pc.invert(pc.is_in(pieces, cache_hits["piece"])))
        ids_by_piece = dict(
            self._encode_new(cache_misses.to_numpy(zero_copy_only=False).tolist())
        )
        new_entries = pa.table(
            [list(ids_by_piece), list(ids_by_piece.values())],
            schema=_ENCODED_PIECES_SCHEMA,
        )
        self._remember(
            new_entries.filter(
                pc.less_equal(
                    pc.binary_length(new_entries["piece"]), MAX_CACHED_PIECE_BYTES
                )
            )
        )
        entries = pa.concat_tables([cache_hits, new_entries])
        return (
            entries["ids"].combine_chunks().take(pc.index_in(pieces, entries["piece"]))
        )

    def _remember(self, new: pa.Table) -> None:
        n_retained = len(self._known)
        if n_retained + len(new) > REMEMBERED_PIECES:
            # Frequent words tend to be cached early, so evict the newest entries.
            n_retained -= min(n_retained, max(len(new), REMEMBERED_PIECES // 4))
        self._known = pa.concat_tables([self._known[:n_retained], new])
        if self._known["piece"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()

    def _encode_new(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode uncached pieces. Those that begin with a split point are safe to concatenate, so they are batched."""
        prefixes = np.array(pieces, "S2").view(np.uint8).reshape(-1, 2)
        batchable = (_SEPARATOR[prefixes[:, 0]] & _VISIBLE[prefixes[:, 1]]).tolist()
        unbatched_pieces = [
            piece for piece, can_batch in zip(pieces, batchable) if not can_batch
        ]
        yield from zip(
            unbatched_pieces,
            self._whole([piece.decode() for piece in unbatched_pieces]),
        )
        for batch in batched(
            (piece for piece, can_batch in zip(pieces, batchable) if can_batch),
            _PIECES_PER_CALL,
        ):
            strings = [piece.decode() for piece in batch]
            encoding = self._tokenizer.encode(
                "".join(strings), add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            token_offsets = np.searchsorted(
                [start for start, _ in encoding.offsets],
                lengths_to_offsets(list(map(len, strings))),
            )
            yield from zip(
                batch,
                [
                    ids[start:end]
                    for start, end in pairwise(
                        (token_offsets * ID_TYPE.itemsize).tolist()
                    )
                ],
            )


_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer definition read on the driver and broadcast, together with the end-of-document token id."""

    digest: str
    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> BroadcastTokenizer:
        """Read and broadcast the tokenizer file at `path`. Its size is bounded by the vocabulary."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        return cls(
            xxhash.xxh3_128_hexdigest(tokenizer_json.encode()),
            spark.sparkContext.broadcast(tokenizer_json),
            end_id,
        )

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's token ids followed by `end_id`. Each worker caches its latest encoder across tasks."""
        if self.digest not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self.digest] = Encoder(self.definition.value)
        end_id_bytes = np.array([self.end_id], ID_TYPE).tobytes()
        return [ids + end_id_bytes for ids in _encoder_cache[self.digest].encode(texts)]


def _find_split_offsets(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split `content` into pieces.

    Splits fall between texts, before the last space or line feed preceding a word, and between a letter and punctuation.
    """
    is_split = np.zeros(len(content) + 1, bool)
    positions = np.flatnonzero(content[1:-1] < ord("A")) + 1
    candidate_bytes = content[positions]
    starts_word = _SEPARATOR[candidate_bytes] & _VISIBLE[content[positions + 1]]
    is_split[
        positions[
            starts_word
            | (_PUNCTUATION[candidate_bytes] & _LETTER[content[positions - 1]])
        ]
    ] = True
    # The byte after a text's last byte belongs to the next text, so it can't start a word in this one.
    is_split[text_offsets - 1] = False
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
