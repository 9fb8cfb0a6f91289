"""Token ids of whole texts for a byte-level BPE vocabulary.

The vocabulary comes from a tokenizer's JSON file.  Where merges are ranked by the ids they
make, as in this kind of vocabulary, ids depend on the ranked byte strings alone, and the
fast encoder for those gives the same ids as the file's own tokenizer.  It fails on very
long runs of white space, so texts with these go to the file's own tokenizer, as do texts
with the name of a special token, which becomes that token's one id.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE cuts texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White-space characters in a row that are left to the file's tokenizer; the fast encoder's
#: stack overflows at about 1,000,000.
LONG_BLANK = 500_000


def _byte_of_sign() -> dict[str, int]:
    """The sign by which the file writes each byte: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer file; ValueError if it cuts or merges in another way."""
    file = json.loads(Path(path).read_text(encoding="utf-8"))
    cut, vocabulary = file["pre_tokenizer"], file["model"]["vocab"]
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in file["model"]["merges"]]
    if cut["type"] != "ByteLevel" or cut["add_prefix_space"] or file["normalizer"] or merged != sorted(merged):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    signs, special = _byte_of_sign(), {token["content"]: token["id"] for token in file["added_tokens"]}
    ranks = {bytes(signs[sign] for sign in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(Path(path).stem, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.cache
def own_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def has_long_blank(text: str) -> bool:
    return len(text) >= LONG_BLANK and re.search(rf"(?<!\s)\s{{{LONG_BLANK}}}", text) is not None


def encode(texts: list[str], path: str) -> list[bytes]:
    """Ids of each text as unsigned 32-bit numbers."""
    encode_text, names = encoding(path).encode_ordinary, encoding(path).special_tokens_set

    def ids(text: str) -> list[int]:
        if has_long_blank(text) or any(name in text for name in names):
            return own_tokenizer(path).encode(text, add_special_tokens=False).ids
        return encode_text(text)

    return [array("I", ids(text)).tobytes() for text in texts]
