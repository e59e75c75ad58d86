"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken

from wxflow.llm.common import ship

ship(__name__)

#: How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
#: Spaces beside other white space, where words can't be encoded one by one.
WIDE_SPACE = re.compile(r" \s|\s |^\s|\s$")
#: Words whose ids are remembered at a time.
REMEMBERED = 200_000


class _Words(dict):
    """Token ids by word, each computed when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.encode(word)
        return ids


def load_tokenizer(folder: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as unsigned 32-bit little-endian numbers.

    Gives the ids of ``byte_bpe_50k.json``, from the same vocabulary's rank
    file, which is several times faster to apply. A single space between two
    words always starts a new token, so words are encoded once and remembered.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    coder = tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID}
    )

    def whole(text: str) -> bytes:
        return np.array(coder.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    words = _Words(whole)

    def encode(text: str) -> bytes:
        if WIDE_SPACE.search(text) or END_OF_TEXT in text:
            return whole(text)
        first, *rest = text.split(" ")
        return words[first] + b"".join([words[" " + word] for word in rest])

    return encode
