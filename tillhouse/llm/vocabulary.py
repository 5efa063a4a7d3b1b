"""Byte-level BPE vocabularies, loaded from rank files or tokenizer JSON configs."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return a file's path in ``directory`` (default: ``$TOKENIZER_DIR``). The file need not exist on executors."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``ids`` maps token bytes to token ids; ``merges`` maps id pairs to (rank, merged id)."""

    ids: dict[bytes, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    byte_ids: tuple[int, ...]
    special_tokens: tuple[str, ...] = ()

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file. Any pair that concatenates to a token is a merge, ranked by that token's id."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = {}
        for token, rank in ids.items():
            pairs = (
                (ids.get(token[:i]), ids.get(token[i:])) for i in range(1, len(token))
            )
            merges |= dict.fromkeys(
                (pair for pair in pairs if None not in pair), (rank, rank)
            )
        return cls(ids, merges, _byte_ids(ids))

    @classmethod
    def from_json(cls, path: str | Path) -> Vocabulary:
        """Load the JSON config of a plain byte-level BPE tokenizer. Raise ``ValueError`` for any other type."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} does not describe a plain byte-level BPE tokenizer"
            )
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        ids = {
            token.translate(char_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        return cls(
            ids,
            merges,
            _byte_ids(ids),
            tuple(token["content"] for token in config["added_tokens"]),
        )

    def spellings(self) -> pa.Array:
        """Return the token bytes indexed by token id, with nulls for unassigned ids."""
        id_to_token = {token_id: token for token, token_id in self.ids.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )


def _byte_ids(ids: dict[bytes, int]) -> tuple[int, ...]:
    return tuple(ids[bytes([value])] for value in range(256))


def _build_char_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 to the non-printable and space bytes. Other bytes use their Latin-1 character."""
    escaped_bytes = [
        value
        for value in range(256)
        if not chr(value).isprintable() or chr(value) == " "
    ]
    return {256 + index: value for index, value in enumerate(escaped_bytes)}


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    variant_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or any(map(model.get, variant_options))
        )
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    )
