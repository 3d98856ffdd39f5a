"""Fast, exact token ids from a byte-level BPE tokenizer file.

Texts repeat their words, so each task encodes every distinct word once and
looks the others up. This gives the very ids of encoding the whole text:
byte-level BPE first splits a text where white space meets other characters,
and never merges across such a place. Texts that hold one of the tokenizer's
added tokens are encoded whole, because those are cut out before that split,
and so are all texts of a tokenizer file that splits them in another way.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable

import regex

# Unicode's white space, which the tokenizers' \s means; Python's \s has more.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
# The split of byte-level BPE: contractions, letters, digits, other signs, white space.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words a task remembers; more are forgotten at once, so memory stays bounded.
_REMEMBERED = 600_000

_encoders: dict[str, "TokenEncoder"] = {}


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self._packed = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._known: dict[str, bytes] = {}
        steps = json.loads(self._tokenizer.to_str())
        split = steps["pre_tokenizer"] or {}
        self._by_word = (
            steps["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
        )

    def _pack(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._packed.__getitem__, ids))

    def _piece(self, piece: str) -> bytes:
        words = [piece] if piece[piece[0] == " " :].isalpha() else _SPLIT.findall(piece)
        ids: list[int] = []
        for word in words:
            letters = word.replace(" ", "\u0120")  # printable ASCII stands for itself
            if not (word.isascii() and word.isprintable()):
                letters = word.encode().decode("latin-1").translate(self._letters)
            ids += [t.id for t in self._model.tokenize(letters)]
        return self._pack(ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; none for a null or empty one."""
        if not text:
            return b""
        if not self._by_word or any(token in text for token in self._added):
            return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)
        known, pieces = self._known, _PIECE.findall(text)
        if len(known) > _REMEMBERED:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = self._piece(piece)
        return b"".join(map(known.__getitem__, pieces))


def encoder(tokenizer_file: str) -> TokenEncoder:
    """This process's encoder for a tokenizer file, kept from task to task."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TokenEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def encode_all(tokenizer_file: str, texts: Iterable[str | None]) -> Iterable[bytes]:
    return map(encoder(tokenizer_file).encode, texts)
