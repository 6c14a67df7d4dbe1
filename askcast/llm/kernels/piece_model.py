"""Vocabulary parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types and the whitespace marker defined by the SentencePiece format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE_MARK = "▁"


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a serialised protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Whitespace markers in ``text`` are replaced with plain spaces."""

    text: str
    score: float
    kind: int


def read_pieces(model: bytes) -> list[Piece]:
    """Return the model's pieces in id order, using the decoded surface form for the unknown piece.

    Raises ``ValueError`` if the model has unsupported settings that would produce incorrect ids.
    """
    fields = list(_iter_proto_fields(model))
    trainer_spec, normaliser_spec = (
        dict(_iter_proto_fields(dict(fields).get(number, b""))) for number in (2, 3)
    )
    pieces = []
    for entry in (
        dict(_iter_proto_fields(value)) for number, value in fields if number == 1
    ):
        kind = entry.get(3, NORMAL)
        text = trainer_spec.get(44, " ⁇ ".encode()) if kind == UNKNOWN else entry[1]
        (score,) = struct.unpack("<f", entry.get(2, bytes(4)))
        pieces.append(Piece(text.decode().replace(SPACE_MARK, " "), score, kind))

    texts = {piece.text for piece in pieces if piece.kind == NORMAL}
    requirements = {
        "byte-pair encoding": trainer_spec.get(3) == 2,
        "byte fallback": trainer_spec.get(35),
        "no character normalisation": not normaliser_spec.get(2),
        "a space before each text": normaliser_spec.get(3, True),
        "white space kept and marked": not normaliser_spec.get(4, True)
        and normaliser_spec.get(5, True),
        "no user-defined pieces": {p.kind for p in pieces}
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        "pieces within words": not any(" " in text.lstrip(" ") for text in texts),
        "a piece for each character in use": set(" ".join(texts)) <= texts,
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"the model must have {', '.join(unmet)}")
    return pieces
