"""Byte-level BPE tokenization from a ranks file, using SentencePiece to apply the merges.

Rank-based BPE and SentencePiece both merge the adjacent pair that forms the best-ranked token,
leftmost first. A SentencePiece model built directly from the ranks therefore produces the same ids:
its pieces are the byte-mapped tokens, scored by negative rank, and normalisation is disabled. No
tokenizer is trained.
"""

import base64
import itertools
import struct
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from reelmetrics.llm import workers
from reelmetrics.llm.documents import doc_id, valid_utf8_text
from reelmetrics.llm.pretokens import (
    TEXT_CHUNK_BYTES,
    SegmentCache,
    Segments,
    bytes_to_unicode,
    pretokens,
    unmapped,
)
from reelmetrics.llm.vocabularies import read_vocabulary


class ByteBpe:
    """Column tokenizer backed by a ``.tiktoken`` file; matches tiktoken without special tokens."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        workers.prepare_workers(spark)
        lines = map(str.split, read_vocabulary(spark, ranks_path).splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self._model = spark.sparkContext.broadcast(_Model.of(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an ``array<int>`` of token ids, empty for null or empty text."""
        model = self._model

        @arrow_udf("array<int>")
        def encode_udf(texts: pa.Array) -> pa.Array:
            return model.value.encode(texts)

        # Mark as nondeterministic so Spark does not rerun the UDF for each reference to the ids.
        return encode_udf.asNondeterministic()(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes; null if the array is null or has a null or unknown id."""
        model = self._model

        @arrow_udf("binary")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return model.value.decode(ids)

        return decode_udf(token_ids)

    def round_trip(
        self, docs: DataFrame, *passthrough_cols: Column | str, packed: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``passthrough_cols`` and ``token_ids, n_tokens, decoded`` per row.

        Runs :meth:`encode` and :meth:`decode` in one Python worker instead of two. If ``packed`` is
        set, ids are serialised as little-endian unsigned 32-bit integers, the format trainers read.
        """
        model = self._model
        ids_type = "binary" if packed else "array<int>"

        @arrow_udf(f"token_ids {ids_type}, n_tokens long, decoded binary")
        def round_trip_udf(texts: pa.Array) -> pa.Array:
            ids = model.value.encode(texts)
            token_counts = ids.value_lengths().cast(pa.int64())
            decoded = model.value.decode(ids)
            fields = [
                _serialize_token_ids(ids) if packed else ids,
                token_counts,
                decoded,
            ]
            return pa.StructArray.from_arrays(
                fields, ["token_ids", "n_tokens", "decoded"]
            )

        tokens = round_trip_udf.asNondeterministic()(valid_utf8_text()).alias("tokens")
        encoded = docs.select(
            F.struct(doc_id(), *passthrough_cols).alias("document"), tokens
        )
        return encoded.select("document.*", "tokens.*")


def build_sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Build a serialised ``ModelProto`` with one piece per token, in the order of ``ranks``.

    The numeric literals are field numbers and enum values from SentencePiece's protobuf schema.
    """
    pieces = [
        _encode_protobuf_field(1, bytes_to_unicode(token).encode())
        + _encode_protobuf_field(2, -float(rank))
        for token, rank in ranks.items()
    ]
    # The format requires an unknown piece. Byte-mapped text has no spaces, so it never matches.
    unknown_piece = _encode_protobuf_field(1, b"<not used>") + _encode_protobuf_field(
        3, 2
    )
    # Set the model type to BPE, give the unknown piece the last id, and disable the BOS, EOS and
    # padding pieces.
    trainer_spec = (
        _encode_protobuf_field(3, 2)
        + _encode_protobuf_field(40, len(pieces))
        + b"".join(_encode_protobuf_field(n, -1) for n in (41, 42, 43))
    )
    # Disable the dummy prefix, whitespace collapsing and whitespace escaping.
    normalizer_spec = _encode_protobuf_field(1, b"identity") + b"".join(
        _encode_protobuf_field(n, 0) for n in (3, 4, 5)
    )
    fields = [_encode_protobuf_field(1, piece) for piece in [*pieces, unknown_piece]]
    return b"".join(
        [
            *fields,
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normalizer_spec),
        ]
    )


@dataclass
class _Model:
    serialised: bytes
    ranks: np.ndarray
    cache: SegmentCache = field(default_factory=SegmentCache)

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "_Model":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if max(ranks.values()) > 2**24:
            raise ValueError(
                "Scores are 32-bit floats, which cannot tell such high ranks apart."
            )
        ranks = {token: rank for token, rank in ranks.items() if token}
        return cls(
            build_sentencepiece_model(ranks), np.fromiter(ranks.values(), np.int32)
        )

    @workers.frugal
    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(self._encode_piece, workers.iter_chunks(texts, TEXT_CHUNK_BYTES)))
        )

    @workers.frugal
    def decode(self, ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(self._decode_piece, workers.iter_chunks(ids, TEXT_CHUNK_BYTES)))
        )

    def _encode_piece(self, texts: pa.Array) -> pa.Array:
        segments = Segments.of(texts)
        encoded_segments = self.cache.results(segments.distinct, self._packed_ids)
        packed = pa.array(encoded_segments, pa.large_binary())
        _, offsets, data_buffer = packed.take(segments.indexes).buffers()
        offsets = np.frombuffer(offsets, np.int64)[segments.offsets] // 4
        ids = np.frombuffer(data_buffer or b"", np.int32, offsets[-1])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _decode_piece(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._token_bytes))
        )
        tokens = self._token_bytes.take(pc.if_else(in_range, flat_ids, None))
        offsets = pa.array(
            workers.lengths_to_offsets(ids.value_lengths().fill_null(0)), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialised)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        ids = list(range(len(self.ranks)))
        return dict(zip(self._processor.id_to_piece(ids), ids))

    @cached_property
    def _token_bytes(self) -> pa.Array:
        token_by_rank = dict(zip(self.ranks.tolist(), map(unmapped, self._piece_ids)))
        return pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )

    def _packed_ids(self, segments: list[str]) -> list[bytes]:
        segment_pretokens = list(map(pretokens, segments))
        flat_pretokens = list(itertools.chain.from_iterable(segment_pretokens))
        encoded = self._processor.encode(flat_pretokens, num_threads=1)
        # Rank-based BPE emits an in-vocabulary pre-token as is, even if no merge produces it.
        for index, piece_id in enumerate(map(self._piece_ids.get, flat_pretokens)):
            if piece_id is not None:
                encoded[index] = [piece_id]
        piece_ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int32)
        id_bytes = self.ranks[piece_ids].tobytes()
        offsets = workers.lengths_to_offsets(list(map(len, encoded)))[
            workers.lengths_to_offsets(list(map(len, segment_pretokens)))
        ]
        return [
            id_bytes[start:end]
            for start, end in itertools.pairwise((4 * offsets).tolist())
        ]


def _serialize_token_ids(ids: pa.Array) -> pa.Array:
    rows = ids.to_numpy(zero_copy_only=False)
    return pa.array([row.astype("<u4").tobytes() for row in rows], pa.binary())


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value % 2**64)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
