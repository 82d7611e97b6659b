"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os

import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256  # the id that the vocabulary leaves free

# How the vocabulary's texts are split before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def load_encoder(ranks: bytes) -> tiktoken.Encoding:
    """An encoder from the content of a rank file."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=merges, special_tokens={})


def encode(encoder: tiktoken.Encoding, text: str | None) -> list[int]:
    return encoder.encode_ordinary(text) if text else []
