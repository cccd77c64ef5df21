"""Byte-level byte-pair encoding of whole texts inside tasks, from a tokenizer's JSON file.

The ids are those of the `tokenizers` library for the same file.  They are made
with `tiktoken`, about five times as fast, which needs tokens that were merged in
the order of their ids and the split pattern that all such files share.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

#: The pattern by which byte-level tokenizers split texts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_letter() -> dict[str, int]:
    """Token files write a byte as its Latin-1 letter if that prints, else as the next letter from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in prints]
    return {chr(byte): byte for byte in prints} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=4)
def _loaded(definition: str) -> tiktoken.Encoding:
    parts, letters = json.loads(definition), byte_of_letter()
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ranks = {
        bytes(letters[letter] for letter in token): rank
        for token, rank in parts["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def byte_tokenizer_definition(path: str) -> str:
    """The tokenizer file's text, checked for what the encoding relies on."""
    definition = Path(path).read_text(encoding="utf-8")
    parts = json.loads(definition)
    split, model = parts.get("pre_tokenizer") or {}, parts["model"]
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    if model["type"] != "BPE" or not plain or parts.get("normalizer") is not None:
        raise ValueError(f"{path}: only byte-level tokenizers that take texts as they are can be used")
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    if merged != sorted(merged):
        raise ValueError(f"{path}: tokens are not numbered in the order of their merges")
    return definition


def byte_token_ids(texts: pa.Array, definition: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, each closed by `end_id` if given, and the offsets of each text's ids; a null text has none."""
    encoding, end = _loaded(definition), np.array([] if end_id is None else [end_id], np.uint32)
    ids = [np.empty(0, np.uint32)]
    for text in texts.to_pylist():
        ids += encoding.encode_to_numpy(text or "", allowed_special="all"), end
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.concatenate(ids), np.cumsum(sizes)[::2]
