"""Parse the vocabulary and settings needed for encoding and decoding from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_MODEL_TYPE = 3
NORMALIZER_DUMMY_PREFIX = 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    `ids` and `scores` cover the normal pieces, `byte_ids` holds the byte fallback ids, and `surfaces` holds the
    decoded bytes for each id.
    """

    is_bpe: bool
    adds_prefix: bool
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceModel:
        """Parse a serialized unigram or BPE model. User-defined pieces and pieces that span words are unsupported."""
        fields = list(_parse_protobuf_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (MODEL_TRAINER, MODEL_NORMALIZER)
        )
        model_type = trainer_spec.get(TRAINER_MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")

        ids = {}
        scores = {}
        byte_ids = {}
        surfaces = []
        unknown_id = 0
        for piece_id, piece in enumerate(
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == MODEL_PIECES
        ):
            text = piece[PIECE_TEXT].decode()
            kind = piece.get(PIECE_KIND, NORMAL)
            if kind == NORMAL and SPACE_MARKER not in text.lstrip(SPACE_MARKER):
                ids[text], (scores[text],) = piece_id, struct.unpack(
                    "<f", piece.get(PIECE_SCORE, bytes(4))
                )
                surfaces.append(text.replace(SPACE_MARKER, " ").encode())
            elif kind == BYTE:
                surfaces.append(bytes([int(text.strip("<>"), 16)]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif kind == UNKNOWN:
                unknown_id = piece_id
                surfaces.append(UNKNOWN_SURFACE.encode())
            elif kind == CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(
                    f"the piece {text!r} is user-defined, unused or spans words"
                )
        adds_prefix = bool(normalizer_spec.get(NORMALIZER_DUMMY_PREFIX, True))
        return cls(
            model_type == BPE, adds_prefix, ids, scores, byte_ids, unknown_id, surfaces
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] - 0x80) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
