"""Tokenizer files as small values that travel with a task, and exact encoding of short texts.

A :class:`Vocabulary` holds a file's bytes, so executors need no copy of the
file. Long texts are encoded by :mod:`erario.llm.bpe`, which joins the ids of
shorter parts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: How byte-level tokenizers split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points whose class no recent Unicode version has changed; others may be unassigned in one version and letters in the next.
SETTLED = ((0x0, 0x85F), (0x900, 0xBFF), (0xE00, 0xE7F), (0x10A0, 0x13F5), (0x1E00, 0x2BFF), (0x3000, 0x312E), (0x3131, 0x318E), (0x3400, 0x4DB5), (0x4E00, 0x9FEF), (0xAC00, 0xD7A3), (0xFF00, 0xFFEE), (0x1F300, 0x1F9FF))
UNSETTLED = re.compile("[^" + "".join(f"{chr(a)}-{chr(b)}" for a, b in SETTLED) + "]")


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file."""

    kind: str
    content: bytes

    @staticmethod
    def read(path: str) -> "Vocabulary":
        with open(path, "rb") as file:
            return Vocabulary(os.path.splitext(path)[1], file.read())

    def digest(self) -> str:
        """Names the tokenizer's version: it changes with any byte of the file."""
        return hashlib.sha256(self.kind.encode() + self.content).hexdigest()

    def encoder(self) -> "Encoder":
        """The encoder of this file; a Python worker builds it once."""
        return _encoder(self.kind, self.content)


@lru_cache(maxsize=2)
def _encoder(kind: str, content: bytes) -> "Encoder":
    return SentencePieceEncoder(content) if kind == ".model" else TokenizersEncoder(content)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """``encode`` gives a text's ids without added special tokens; ``joins`` says whether parts may be joined by bytes."""

    joins = False

    def encode(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def decode(self, ids) -> str:
        raise NotImplementedError


class SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), dtype="<u4")

    def decode(self, ids) -> str:
        return self.model.decode([int(i) for i in ids])


class TokenizersEncoder(Encoder):
    """Ids as the tokenizers library gives them, with special strings in a text read as special tokens.

    Where the file is a plain byte-level BPE whose ids follow its merges, the
    same merges run in tiktoken, which takes a third of the time. Texts with
    characters whose class depends on the Unicode version stay with the library.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content.decode("utf-8"))
        self.library.no_truncation()
        self.library.no_padding()
        self.fast = None
        state = json.loads(content)
        before, model = state.get("pre_tokenizer") or {}, state["model"]
        if state.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space"):
            self._byte_level(model, state["added_tokens"])

    def _byte_level(self, model: dict, added: list[dict]) -> None:
        alphabet, vocab = byte_alphabet(), model["vocab"]
        special = {t["content"]: t["id"] for t in added}
        self.token_bytes = {i: bytes(map(alphabet.__getitem__, t)) for t, i in vocab.items() if t not in special}
        self.token_bytes |= {i: t.encode("utf-8") for t, i in special.items()}
        self.joins = True
        merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added) and not model.get("dropout") and not model.get("ignore_merges")
        if plain and merged == sorted(set(merged)) and len(merged) + 256 == len(vocab) - sum(t in vocab for t in special) and merged[0] >= 256:
            import tiktoken

            ranks = {b: i for i, b in self.token_bytes.items() if i not in special.values()}
            self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if self.fast is None or UNSETTLED.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self.fast.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids) -> str:
        return self.library.decode([int(i) for i in ids], skip_special_tokens=False)
