"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists the byte strings of a vocabulary with their merge ranks. The
vocabulary is written directly as a sentencepiece BPE model: each byte becomes one
printable character, each piece scores its negative rank, and texts are not
normalised. Texts are split by a pattern and every piece of text is encoded alone;
ids are the ranks. Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.pretokens import PretokenTable, text_groups
from tabclass.llm.text_batches import release_memory

#: Whole texts are decoded together up to so many ids, to bound the memory of index arrays.
DECODED_IDS = 1 << 18
#: Private-use characters stand for the 256 bytes.
FIRST_CHARACTER = 0xE000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a rank file (base64 and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def default_rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _field(number: int, payload: bytes | int | float) -> bytes:
    """One protocol-buffer field: a number, a 32-bit float or bytes."""
    if isinstance(payload, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", payload)
    if isinstance(payload, int):
        return bytes([number << 3, payload])
    size, length = b"", len(payload)
    while length > 127:
        size, length = size + bytes([length & 127 | 128]), length >> 7
    return bytes([number << 3 | 2]) + size + bytes([length]) + payload


def as_characters(text: bytes) -> str:
    """Every byte as one character of the model's alphabet."""
    return text.decode("latin-1").translate(_CHARACTERS)


_CHARACTERS = {byte: FIRST_CHARACTER + byte for byte in range(256)}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model; piece numbers follow the ranks.

    Ranks need not be consecutive, but all 256 single bytes must be there.
    """
    missing = [byte for byte in range(256) if bytes([byte]) not in ranks]
    if missing:
        raise ValueError(f"the vocabulary lacks the bytes {missing[:5]}")
    pieces = [_field(1, as_characters(token).encode()) + _field(2, float(-rank)) for token, rank in sorted(ranks.items(), key=lambda item: item[1])]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    bpe = _field(3, 2)
    as_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, bpe) + _field(3, as_is)


class TokenBytes:
    """The bytes of all tokens, for decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
        self.values = np.frombuffer(b"".join(tokens), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(token) for token in tokens])])

    def decode_group(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in one array, and how many each id has."""
        return gather_runs(self.values, self.bounds, ids)


class ByteBpe:
    """Encodes texts to ranks and decodes ranks to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.model = sentencepiece_model(ranks)
        self._start()

    def _start(self) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self._pretokens = PretokenTable()
        self._rank_of = np.array(sorted(self.ranks.values()), np.int32)
        self._number_of = {rank: number for number, rank in enumerate(self._rank_of.tolist())}
        self._forget()

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "model": self.model}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _forget(self) -> None:
        self._pretokens.clear()
        self._piece_ids, self._piece_bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Encode the new pre-tokens: one that is a token keeps it, others are merged."""
        whole = [piece.encode() for piece in self._pretokens.take_new()]
        if not whole:
            return
        merged = self._processor.encode([as_characters(text) for text in whole], num_threads=1)
        merged = [[self._number_of[self.ranks[text]]] if text in self.ranks else found for text, found in zip(whole, merged)]
        numbers = np.fromiter(chain.from_iterable(merged), np.int64)
        bounds = self._piece_bounds[-1] + np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged)))
        self._piece_ids = np.concatenate([self._piece_ids, self._rank_of[numbers]])
        self._piece_bounds = np.concatenate([self._piece_bounds, bounds])

    def encode_group(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of all texts in one array, and how many each text has; special tokens are ordinary text."""
        if self._pretokens.full():
            self._forget()
        pieces, bounds = self._pretokens.number(texts)
        self._learn()
        ids, lengths = gather_runs(self._piece_ids, self._piece_bounds, pieces)
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[bounds])

    def encode(self, text: str) -> list[int]:
        """Ranks of one whole text."""
        return self.encode_group([text])[0].tolist()

    def decode(self, ids: list[int]) -> bytes:
        return TokenBytes(self.ranks).decode_group(np.asarray(ids, np.int64))[0].tobytes()


def gather_runs(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[bounds[i]:bounds[i + 1]]`` of all chosen i; also their lengths."""
    starts = bounds[chosen]
    lengths = bounds[chosen + 1] - starts
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)], lengths


def encode_texts(df: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ranks of the whole text; a null text counts as empty.

    A column of that name is replaced; all others stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in batches:
            for group in text_groups(texts):  # each is handed over at once, so only one is held
                ids, counts = own.encode_group(group)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))

    return df.withColumn("token_ids", encode(F.col(text)))


def recode_texts(df: DataFrame, bpe: ByteBpe, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, what the ids stand for, in one pass over the texts.

    Each group of texts is decoded right after it is encoded, so ids are never read
    back. A null text counts as empty; columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("struct<token_ids:array<int>,decoded:string>")
    def recode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        tokens = TokenBytes(own.ranks)
        for texts in batches:
            for group in text_groups(texts):
                ids, counts = own.encode_group(group)
                data, lengths = tokens.decode_group(ids)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                decoded = pa.Array.from_buffers(pa.string(), len(group), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.StructArray.from_arrays([lists, decoded], ["token_ids", "decoded"])
        texts = group = ids = data = lists = decoded = None
        own._forget()
        release_memory()

    kept = [name for name in df.columns if name not in ("token_ids", "decoded")]
    return df.select(*kept, recode(F.col(text)).alias("recoded")).select(*kept, "recoded.*")


def decode_tokens(df: DataFrame, bpe: ByteBpe, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; null ids give no bytes.

    A column of that name is replaced; all others stay. An id beyond the vocabulary
    is an error.
    """
    shared = df.sparkSession.sparkContext.broadcast(TokenBytes(bpe.ranks))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for lists in batches:
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            first = 0
            while first < len(lists):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + DECODED_IDS, side="right")) - 1)
                data, lengths = own.decode_group(ids[bounds[first] : bounds[last]])
                ends = np.concatenate([[0], np.cumsum(lengths)])[bounds[first : last + 1] - bounds[first]].astype(np.int32)
                yield pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(data)])
                first = last

    return df.withColumn("decoded", decode(F.col(token_ids)))
