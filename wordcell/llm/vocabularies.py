"""Public tokenizers for use inside Spark tasks: ids of texts, and the bytes of each id."""

from __future__ import annotations

import json
from functools import lru_cache

# How byte-level vocabularies cut a text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, have the
    characters from U+0100 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelVocabulary:
    """A byte-level BPE vocabulary read from a ``tokenizers`` file.

    Its merges stand in order of their ids, so tiktoken, which merges by id, gives the
    same ids several times faster.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, entry)): i for entry, i in spec["model"]["vocab"].items() if entry not in special}
        self.special = tuple(special)
        self.bytes = {i: token for token, i in ranks.items()} | {i: text.encode() for text, i in special.items()}
        self._encoding = tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str, special: bool = False) -> list[int]:
        """The ids of a text; with ``special``, strings of special tokens in it become those tokens."""
        if special and any(token in text for token in self.special):
            return self._encoding.encode(text, allowed_special="all")
        return self._encoding.encode_ordinary(text)

    def encode_to_numpy(self, text: str):
        """The ids of a text as an array, without special tokens."""
        return self._encoding.encode_to_numpy(text, disallowed_special=())


class PieceVocabulary:
    """A ``sentencepiece`` model; it puts a space before every text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes = {i: bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)}

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@lru_cache
def byte_level(path: str) -> ByteLevelVocabulary:
    """The vocabulary of this worker process; later tasks find it again."""
    return ByteLevelVocabulary(path)


@lru_cache
def piece_level(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)
