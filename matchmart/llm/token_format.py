"""The token file format: frequency ranks encoded with Stream VByte (Lemire, Kurz and Rupp, 2018).

Each token id is replaced by its frequency rank in the corpus, so the 256 most frequent take one byte. A rank takes
one to four data bytes. The byte count minus one is stored in two bits of a separate control byte, lowest bits first.

A file is a sequence of blocks, each containing whole documents. All numbers are little-endian:

    header       b"TOK1", document count (u32), global token offset (u64), data size in bytes (u64)
    documents    per document: doc_id (i64), doc_id validity flag (u8), token count (u32)
    control      one byte per group of four tokens; the last group is padded with rank 0
    data
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matchmart.llm.tokenization import ID_TYPE

MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])

# Maps each control byte to a mask of the stored bytes among the 16 bytes of its four values.
_DATA_BYTE_MASKS = np.array(
    [
        [byte % 4 <= control >> (byte // 4 * 2) & 3 for byte in range(16)]
        for control in range(256)
    ]
)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as Stream VByte control bytes and data bytes."""
    padded = np.zeros(-(-len(values) // 4) * 4, ID_TYPE)
    padded[: len(values)] = values
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, np.compress(
        _DATA_BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8)
    )


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` integers, using one table lookup per control byte to position its data bytes."""
    values = np.zeros(4 * len(control), ID_TYPE)
    values.view(np.uint8)[np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))] = data
    return values[:count]


@dataclass(frozen=True)
class TokenBlock:
    """A block of consecutive documents: its global token offset, doc_ids, token counts and token ranks."""

    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    ranks: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the block to its on-disk format."""
        documents = np.empty(len(self.lengths), _DOCUMENT_DTYPE)
        documents["doc_id"] = self.doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = self.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["tokens"] = self.lengths
        control, data = encode_values(self.ranks)
        header = _HEADER.pack(MAGIC, len(documents), self.start, len(data))
        return b"".join(
            [header, documents.tobytes(), control.tobytes(), data.tobytes()]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> TokenBlock:
        """Deserialize the block at the start of `content`. Raises ValueError if it is invalid or truncated."""
        if len(content) < _HEADER.size or not content.startswith(MAGIC):
            raise ValueError("Not a block of a token file")
        _, n_documents, start, data_size = _HEADER.unpack_from(content)
        documents = np.frombuffer(content, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
        lengths = documents["tokens"].astype(np.int64)
        n_tokens = int(lengths.sum())
        offset = _HEADER.size + documents.nbytes
        control = np.frombuffer(content, np.uint8, -(-n_tokens // 4), offset)
        data = np.frombuffer(content, np.uint8, data_size, offset + len(control))
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        return cls(start, doc_ids, lengths, decode_values(control, data, n_tokens))
