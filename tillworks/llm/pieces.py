"""A pretrained SentencePiece vocabulary, stored as arrays for vectorised batch processing."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"


def load_vocabulary(model_file: str | None = None) -> "Vocabulary":
    """Load a model file, by default from `$TOKENIZER_DIR`. Executors do not need the file."""
    path = (
        Path(model_file)
        if model_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return Vocabulary(path.read_bytes())


class Vocabulary:
    """The vocabulary of a lossless model: byte fallback, no normalisation except a leading space.

    Attributes:
        surfaces: The UTF-8 bytes of each id, with space markers replaced by spaces.
        scores: The model's score for each id.
        is_text: A mask of the ids that are text pieces rather than byte or special tokens.
        byte_ids: The fallback id of each byte.
    """

    def __init__(self, model: bytes):
        self._model = model
        processor = self.processor()
        ids = list(range(processor.get_piece_size()))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if (
            processor.unk_id() in self.byte_ids
            or processor.normalize(" ﬁ  A") != "▁▁ﬁ▁▁A"
        ):
            raise ValueError(
                "the model must have byte fallback and must not normalise texts"
            )

        self.scores = np.array(processor.get_score(ids))
        special_checks = (processor.is_unknown, processor.is_control, processor.is_byte)
        self.is_text = ~np.any(
            [is_special(ids) for is_special in special_checks], axis=0
        )
        text_pieces = {
            piece_id: processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in np.flatnonzero(self.is_text).tolist()
        }
        byte_pieces = {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        surfaces = text_pieces | byte_pieces
        self.surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary())
        self._index_pieces(text_pieces)

    def _index_pieces(self, text_pieces: dict[int, bytes]) -> None:
        """Build a trie of the pieces and record which byte pairs are adjacent within a piece."""
        self._joinable = np.zeros((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        self._joinable[:, 0x80:0xC0] = True
        transitions: dict[int, int] = {}
        terminal_states = {}
        for piece_id, surface in text_pieces.items():
            state = 0
            for byte in surface:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states[state] = piece_id
            for pair in zip(surface, surface[1:]):
                self._joinable[pair] = True
        # The transition at position n leads to state n + 1.
        self._transitions = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_of_state = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_of_state[list(terminal_states)] = list(terminal_states.values())

    def __len__(self) -> int:
        return len(self.scores)

    def processor(self) -> SentencePieceProcessor:
        """Create a SentencePiece processor for the model."""
        return SentencePieceProcessor(model_proto=self._model)

    def separable(self, left_bytes: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
        """Flag adjacent byte pairs that no piece can span, which are always token boundaries."""
        return ~self._joinable.ravel()[left_bytes.astype(np.uint16) << 8 | right_bytes]

    def occurrences(
        self, data: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each byte length with the start offsets and ids of pieces of that length in `data`.

        `data` must end with a sentinel byte that is not valid in UTF-8.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            states = (
                self._transitions.get_indexer(states << 8 | data[starts + length]) + 1
            )
            active = np.flatnonzero(states)
            starts = starts[active]
            states = states[active]
            length = length + 1
            ids = self._piece_of_state[states]
            matches = np.flatnonzero(ids >= 0)
            yield length, starts[matches], ids[matches]

    def decode(self, sequences: pa.ListArray) -> list[str | None]:
        """Decode each id sequence to text, or None if it is null or has a null or out-of-range id.

        Special tokens decode to empty strings, and bytes that are not valid UTF-8 become U+FFFD.
        """
        ids = sequences.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self)))
        surfaces = self.surfaces.take(pc.if_else(in_range, ids, None))
        surface_lists = pa.ListArray.from_arrays(sequences.offsets, surfaces)
        joined = pc.binary_join(surface_lists, pa.scalar(b"", pa.large_binary()))
        return [
            None if text is None else text.removeprefix(b" ").decode(errors="replace")
            for text in pc.if_else(sequences.is_valid(), joined, None).to_pylist()
        ]
