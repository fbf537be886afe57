"""Load byte-level BPE vocabularies from a tiktoken rank file or a tokenizer JSON file."""

import base64
import json
import os
from pathlib import Path

import tiktoken

Ranks = dict[bytes, int]

# Byte-level BPE pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return Path(folder, name)


def _bytes_by_character() -> dict[str, int]:
    """Return the character-to-byte mapping used by JSON vocabularies.

    Printable bytes keep their own code points; the rest are assigned from U+0100 upward.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }


def _parse_tokenizer_ranks(tokenizer: dict) -> Ranks:
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    is_supported = (
        tokenizer["model"]["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer.get("normalizer")
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer is not a byte-level BPE that leaves its input as it is"
        )
    char_to_byte = _bytes_by_character()
    return {
        bytes(char_to_byte[character] for character in token): rank
        for token, rank in tokenizer["model"]["vocab"].items()
    }


def read_ranks(path: str | Path) -> Ranks:
    """Read the mapping from each ordinary token to its id, which is also its merge rank.

    Special tokens are excluded, so their strings are encoded as ordinary text. The file is read on
    the driver; executors receive the ranks by broadcast.
    """
    content = Path(path).read_bytes()
    if Path(path).suffix == ".json":
        return _parse_tokenizer_ranks(json.loads(content))
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def text_encoder(ranks: Ranks) -> tiktoken.Encoding:
    """Build a tiktoken encoder for tokenizing whole texts locally within a task."""
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
