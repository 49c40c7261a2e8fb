"""Token ids of whole texts, from vocabulary files of the ``tokenizers`` library.

A byte-pair tokenizer never merges across the start of a word, so the ids of a
text are those of its space-separated pieces put together. Each worker keeps
the ids of the pieces it has met, and only new pieces reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np

# A space between two other characters that aren't white space: a pre-tokenizer
# starts a new word there, whatever surrounds it. Other white space stays inside its piece.
_WORD_START = re.compile(r" (?<=\S )(?=\S)")
# White space that texts of plain paragraphs don't hold; their pieces also start at line breaks.
_OTHER_SPACE = re.compile(r"[^\S \n]")
_SPACE_RUNS = ("  ", " \n", "\n ", "\n\n\n")

KEPT_CHARACTERS = 12_000_000
# Pieces that are encoded together.
PIECES_AT_ONCE = 256
# Stands after each piece where a vocabulary's tokens don't show where pieces begin; no such piece holds it.
MARK = "\1"
# Stands before the first piece of a text. No text can hold it.
FIRST = "\ud800"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceEncoder:
    """Encode texts as little-endian unsigned 32-bit ids.

    Special tokens written in a text are ordinary text. The ids of pieces are
    kept until their text adds up to ``KEPT_CHARACTERS``, then forgotten.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # Where no token marks the end of a word, these letters stand for a space and a line break.
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[number for token, number in vocabulary.items() if token[0] in "\u0120\u010a"]] = True
        self.mark = " " + MARK if any(token.endswith("</w>") for token in vocabulary) else ""
        self.mark_ids = self.tokenizer.encode(self.mark, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.characters = 0

    def _pieces(self, text: str) -> list[str]:
        if any(run in text for run in _SPACE_RUNS) or text.endswith("\n\n") or _OTHER_SPACE.search(text):
            parts = _WORD_START.split(text)
        else:
            parts = text.replace("\n", " \n").split(" ")
        parts[0] = FIRST + parts[0]  # at the start of a text, no space precedes it
        return parts

    def _learn(self, new: list[str]) -> None:
        """Encode pieces that were not met before."""
        together, alone = [], []
        for piece in new:
            # Most pieces are plain words, which need no closer look.
            whole = piece.isalnum() or piece[:1] != FIRST and MARK not in piece and len(piece.split()) == 1 and not piece[-1].isspace()
            (together if whole else alone).append(piece)
        spell = lambda piece: piece[1:] if piece[:1] == FIRST else piece if piece[:1] == "\n" else " " + piece
        groups = [together[i:i + PIECES_AT_ONCE] for i in range(0, len(together), PIECES_AT_ONCE)]
        joined = ["".join([spell(piece) + self.mark for piece in group]) for group in groups]
        encode = self.tokenizer.encode_batch_fast
        for group, encoding in zip(groups, encode(joined, add_special_tokens=False)):
            ids, start = np.array(encoding.ids, "<u4"), 0
            ends = np.flatnonzero(ids == self.mark_ids[-1]) + 1 if self.mark else np.append(np.flatnonzero(self.begins[ids])[1:], len(ids))
            data = ids.tobytes()
            for piece, end in zip(group, (4 * ends).tolist(), strict=True):
                self.known[piece] = data[start:end - 4 * len(self.mark_ids)]
                start = end
        for piece, encoding in zip(alone, encode([spell(piece) for piece in alone], add_special_tokens=False)):
            self.known[piece] = np.array(encoding.ids, "<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        rows = [self._pieces(text or "") for text in texts]
        if self.characters > KEPT_CHARACTERS:
            self.known, self.characters = {}, 0
        new = list(set().union(*rows).difference(self.known))
        self._learn(new)
        self.characters += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]


_encoders: dict[int, PieceEncoder] = {}


def encoder(definition: str) -> PieceEncoder:
    """This worker's encoder for a definition; it stays between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]


def slices(rows, size: int = 500):
    """Parts of a pandas frame of at most ``size`` rows."""
    for start in range(0, len(rows), size):
        yield rows.iloc[start:start + size]
