"""Byte-level BPE token ids, fast enough for a whole corpus.

A byte-level BPE tokenizer merges inside pre-tokens only. The text is therefore cut where
pre-tokens begin, and each distinct piece is encoded once by the ``tokenizers`` library; a worker
remembers the ids of the pieces it has met. The result equals encoding the text in one go.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain

import regex

# The split pattern of byte-level BPE vocabularies of 50,257 ids.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Where one of these stands, a space, newline, comma or full stop may continue the pre-token before it.
UNSURE = ("\0", "  ", "\n\n", " \n", "\n ", " .", " ,", "\n.", "\n,")
ODD_STOP = re.compile(r"[.,](?<![^\W_][.,])")
ODD_BLANK = re.compile(r"[^\S\n ]")
BYTE_BPE_FILE = "byte_bpe_50k.json"
MAX_PIECES = 400_000  # remembered per worker; beyond it the memory starts anew, ids stay the same
_encoders: dict[str, TextEncoder] = {}


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


class TextEncoder(dict):
    """Encodes whole texts to little-endian unsigned 32-bit token ids; remembers pieces and their ids."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Where the name of a special token stands in a text, the tokenizer reads it as that token.
        special = [re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special) or '(?!)'})")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        if len(self) > MAX_PIECES:
            self.clear()
        parted = [self._parts(text or "") for text in texts]
        new = list(set(chain.from_iterable(parted)).difference(self))
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.update(zip(some, (array("I", x.ids).tobytes() for x in found)))
        return [b"".join(map(self.__getitem__, parts)) for parts in parted]

    def _parts(self, text: str) -> list[str]:
        if not self.special.search(text):
            return _pieces(text)
        parts = self.special.split(text)
        return [x for k, part in enumerate(parts) for x in ([part] if k % 2 else _pieces(part))]


def encoder(tokenizer_file: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _pieces(text: str) -> list[str]:
    """Parts of a text whose ids, put together, are the ids of the text.

    Ordinary prose is cut before each space, newline, comma and full stop; in a text where one of
    them stands beside a blank or another sign, the tokenizer's own pattern makes the parts.
    """
    if any(x in text for x in UNSURE) or ODD_STOP.search(text) or ODD_BLANK.search(text):
        return PRE_TOKEN.findall(text)
    for sign in " \n.,":
        text = text.replace(sign, "\0" + sign)
    return text.split("\0")
