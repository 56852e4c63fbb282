"""Tokenizer files as encoders for Spark tasks.

The driver reads the file and sends it with the tasks, so executors need no
copy of their own; each Python worker builds its encoder once.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import types
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies split text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space as the split pattern sees it; a longer run than this is taken out of a text first.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Words whose token counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def kept_in_worker(name: str, make: Callable[[], object]) -> object:
    """An object that a Python worker makes once and keeps for its later tasks.

    Functions reach workers by value, with new globals for each task, so the
    object hangs on a module of its own.
    """
    kept = sys.modules.setdefault("pageworth_worker_objects", types.ModuleType("pageworth_worker_objects"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)


def tokenizer_version(definition: str) -> str:
    """Digest that names a tokenizer's exact definition."""
    return hashlib.sha256(definition.encode()).hexdigest()


def read_tokenizer(path: str | Path) -> str:
    return Path(path).read_text(encoding="utf-8")


def printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write bytes as printable characters: themselves, or shifted past U+0100 in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoder(definition: str) -> tiktoken.Encoding:
    """Fast encoder with the ids of a byte-level BPE tokenizer whose ids follow its merge order.

    Special tokens in a text get their own ids, as the tokenizer file asks for.
    """
    parsed, byte_of = json.loads(definition), printable_bytes()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"] if t["special"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def text_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text, of any length and content.

    The split pattern overflows on very long runs of white space.  Such a run is
    one word of its own; its last character belongs to what follows, unless that
    is a special token or nothing.
    """
    parts, start = [], 0
    for blank in LONG_BLANK.finditer(text):
        closed = blank.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), blank.end())
        end = blank.end() - (not closed)
        parts += [encoding.encode_to_numpy(text[start:blank.start()], allowed_special="all"),
                  np.array(encoding._encode_single_piece(text[blank.start():end]), np.uint32)]
        start = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], allowed_special="all")])


def token_counter(definition: str) -> Callable[[list[str]], list[int]]:
    """Function from texts to token counts, without added special tokens.

    Tokenizers that drop white space count each word by itself, so a word is
    encoded once and its count remembered; others encode whole texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encoded(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if encoded([" ", "\n", "a b", "a\nb"]) != [0, 0, *[sum(encoded(["a", "b"]))] * 2]:
        return encoded
    known: dict[str, int] = {}

    def counted(texts: list[str]) -> list[int]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list(set().union(*words).difference(known))
        known.update(zip(new, encoded(new)))
        return [sum(map(known.__getitem__, w)) for w in words]

    return counted
