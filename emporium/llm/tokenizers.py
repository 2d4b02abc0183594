"""Two kinds of tokenizer files, read into encoders that also know the bytes of every token."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level tokenizers part a text before they merge bytes.
BYTE_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from this length on overflow the stack of the faster library.
LONG_GAP = re.compile(r"\s{1000}")


class Encoder:
    """Token ids of texts, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[str], list[int]], token_bytes: list[bytes]):
        self.encode = encode
        self.token_bytes = token_bytes
        self.lengths = np.array([len(x) for x in token_bytes], np.int64)

    def spelled(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(4)
def byte_level_encoder(file: bytes) -> Encoder:
    """The encoder of a byte-level BPE ``tokenizer.json``; special tokens in texts are plain text.

    A space is put before every text.
    """
    import tiktoken
    from tokenizers import Tokenizer

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    config = json.loads(file)
    ranks = {bytes(shown[c] for c in token): k for token, k in config["model"]["vocab"].items() if all(c in shown for c in token)}
    special = {x["content"].encode() for x in config["added_tokens"]}
    slow = Tokenizer.from_str(file.decode())
    slow.encode_special_tokens = True
    fast = tiktoken.Encoding("byte-level", pat_str=BYTE_BPE_SPLIT, mergeable_ranks={t: k for t, k in ranks.items() if t not in special}, special_tokens={})
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        token_bytes[k] = token

    def encode(text: str) -> list[int]:
        if LONG_GAP.search(text):
            return slow.encode(f" {text}", add_special_tokens=False).ids
        return fast.encode_ordinary(f" {text}")

    return Encoder(encode, token_bytes)


@lru_cache(4)
def piece_encoder(file: bytes) -> Encoder:
    """The encoder of a SentencePiece model, which puts a space before every text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=file)
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size())]
    token_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
    return Encoder(lambda text: model.encode(text, num_threads=1), token_bytes)
