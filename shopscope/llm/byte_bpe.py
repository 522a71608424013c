"""Token ids of whole texts by a byte-level BPE tokenizer file, exactly as its library gives them.

The split pattern of such tokenizers keeps the last blank of a run for the word after it, which
needs a slow look-ahead.  Cutting the text before that blank gives the same parts with a plain
pattern, and one part is then encoded without regard to the next.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# Split rules of byte-level tokenizers (contractions, letters, numbers, other signs, blanks).
_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Python also counts the separators 0x1C-0x1F as blanks; the tokenizer does not.
_BLANK = r"[^\S\x1c-\x1f]"
_RUN = re.compile(_BLANK + _BLANK)
_CUT = re.compile(f"(?<={_BLANK})(?={_BLANK}(?:\\S|[\\x1c-\\x1f]))")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): n for token, n in spec["model"]["vocab"].items()
                 if all(c in letters for c in token)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merged = [spec["model"]["vocab"][a + b] for a, b in merges]
        split = spec.get("pre_tokenizer") or {}
        if (merged != sorted(merged) or spec.get("normalizer") or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space")):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        ranks = {k: v for k, v in ranks.items() if k.decode("latin-1") not in special}
        self._bpe = tiktoken.Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if self._special.search(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if not _RUN.search(text):
            return array("I", self._bpe.encode_ordinary(text)).tobytes()
        return b"".join(array("I", self._bpe.encode_ordinary(part)).tobytes() for part in _CUT.split(text))


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once per Python process."""
    return ByteBpe(path)
