"""Vectorized byte-pair encoding (BPE) that merges a batch of words in lockstep on ragged arrays."""

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tallystar.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    take_rows,
    to_binary,
)
from tallystar.llm.texts import Words, split_words

_NO_MERGE = np.iinfo(np.int32).max
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# Default pre-tokenization regex for byte-level tokenizers that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Printable Latin-1 is already NFC-normalized and is classified the same in all Unicode versions.
_PRINTABLE_LATIN = r"^ ?[\x21-\x7e\xa1-\xff]+$"


def _byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


class MergeTable:
    """BPE merge rules in rank order. Each symbol must be created before any merge uses it."""

    def __init__(
        self, left_ids: np.ndarray, right_ids: np.ndarray, merged_ids: np.ndarray
    ):
        self._pairs = pd.Index(left_ids.astype(np.int64) << 32 | right_ids)
        self._merged = merged_ids.astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges and return the resulting symbols and offsets. Rows must be non-empty.

        Each iteration merges all occurrences of the lowest-ranked pair in each row. Only pairs
        adjacent to a merge are re-ranked, and rows with no mergeable pair leave the working set.
        """
        output = np.full(len(symbols), -1, np.int32)
        symbols = symbols.copy()
        lengths = np.diff(offsets)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, positions)
        while len(lengths):
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            done = min_ranks == _NO_MERGE
            done_idx = concat_ranges(bounds[:-1][done], lengths[done])
            output[positions[done_idx]] = symbols[done_idx]

            min_ranks[done] = -1
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(ranks == np.repeat(min_ranks, lengths))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_idx] = keep_mask[merge_idx + 1] = False
            new_idx = lengths_to_offsets(keep_mask)
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            ranks = ranks[keep_idx]
            lengths = np.diff(new_idx[bounds])[~done]
            changed = np.concatenate(
                [new_idx[merge_idx], np.maximum(new_idx[merge_idx] - 1, 0)]
            )
            ranks[changed] = self._ranks(symbols, changed)
        output_mask = output >= 0
        return output[output_mask], lengths_to_offsets(output_mask)[offsets]

    def _ranks(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        pairs = symbols[indices].astype(np.int64) << 32 | symbols.take(
            indices + 1, mode="clip"
        )
        ranks = self._pairs.get_indexer(pairs).astype(np.int32)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. "aaaa"), starting from the left."""
    runs = run_starts(indices - np.arange(len(indices)))
    return indices[concat_ranges(0, np.diff(runs)) & 1 == 0]


def _split_before_spaces(texts: pa.StringArray) -> Words:
    """Split texts into words, keeping leading whitespace. No pre-token spans a split point."""
    data, offsets = from_binary(texts)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    lead_bytes = data[char_starts]
    is_boundary = (
        np.isin(lead_bytes[1:], list(b" \t\n"))
        & ~_IS_WHITESPACE_LEAD_BYTE[lead_bytes[:-1]]
    )
    bounds = np.union1d(offsets, char_starts[1:][is_boundary])
    words = to_binary(data, bounds).cast(pa.string()).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


class WordEncoder:
    """Encode texts as token ids using a byte-level BPE `tokenizers` file.

    Two variants are supported: one lowercases, drops whitespace and uses an end-of-word suffix; the
    other preserves the text. In both, each distinct word in a batch is encoded only once. Special
    token strings in the text map to their ids, and no BOS or EOS tokens are added.
    """

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        model = spec["model"]
        normalizer = spec["normalizer"]
        pre_tokenizer = spec["pre_tokenizer"]
        suffix = model.get("end_of_word_suffix") or ""
        if suffix and (normalizer or {}).get("normalizers") == _LOWERCASE_NORMALIZERS:
            self._split_texts = split_words
            self._fold_case = str.lower
            self._pattern = pre_tokenizer["pretokenizers"][0]["pattern"]["Regex"]
        elif (
            not (suffix or normalizer)
            and _BYTE_LEVEL_PRE_TOKENIZER.items() <= (pre_tokenizer or {}).items()
        ):
            self._split_texts = _split_before_spaces
            self._fold_case = str
            self._pattern = _BYTE_LEVEL_PATTERN
        else:
            raise ValueError(
                f"{tokenizer_file} is no byte-level BPE tokenizer of a known kind"
            )
        vocab, alphabet = model["vocab"], _byte_alphabet()
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self._byte_of_char = {ord(char): byte for byte, char in enumerate(alphabet)}
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self._merges = MergeTable(*np.array(merges).T)
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special = "|".join(map(re.escape, self._special_ids)) or r"\n"
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = Tokenizer.from_str(json.dumps(spec | empty_model))

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = self._split_texts(texts)
        _, offsets = self._encode_words(words.vocabulary)
        return np.diff(lengths_to_offsets(np.diff(offsets)[words.codes])[words.offsets])

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        words = self._split_texts(texts)
        ids, offsets = take_rows(*self._encode_words(words.vocabulary), words.codes)
        return ids, offsets[words.offsets]

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        is_latin = pc.and_not(
            pc.match_substring_regex(words, _PRINTABLE_LATIN),
            pc.match_substring_regex(words, self._special),
        ).to_numpy(zero_copy_only=False)
        latin, latin_counts = self._split_latin(words.filter(is_latin))
        other, other_counts, special_ids = self._split_other(words.filter(~is_latin))

        pre_tokens = pa.concat_arrays([latin, other]).dictionary_encode()
        data, offsets = from_binary(pre_tokens.dictionary)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        merged = self._merges.apply(symbols, offsets)
        ids, offsets = take_rows(*merged, pre_tokens.indices.to_numpy())
        for index, special_id in special_ids.items():
            ids[offsets[len(latin) + index]] = special_id

        word_offsets = offsets[
            lengths_to_offsets(np.concatenate([latin_counts, other_counts]))
        ]
        positions = np.where(
            is_latin, is_latin.cumsum(), len(latin_counts) + (~is_latin).cumsum()
        )
        return take_rows(ids, word_offsets, positions - 1)

    def _split_latin(self, words: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize Latin-1 words in one regex scan; return pre-tokens and per-word counts."""
        data, offsets = from_binary(words)
        lines = self._fold_case(
            np.insert(data, offsets[1:], ord("\n")).tobytes().decode()
        )
        matches = pa.array(regex.findall(rf"\n|{self._pattern}", lines), pa.string())
        is_separator = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return matches.filter(~is_separator).cast(pa.binary()), counts

    def _split_other(
        self, words: pa.StringArray
    ) -> tuple[pa.BinaryArray, np.ndarray, dict]:
        """Pre-tokenize the remaining words using the tokenizer's own Unicode tables.

        Returns the pre-tokens, per-word counts and special token ids keyed by pre-token index.
        """
        pre_tokens, offsets, special_ids = [], [0], {}
        normalizer = self._splitter.normalizer
        pre_tokenizer = self._splitter.pre_tokenizer
        for word in words.to_pylist():
            for part in re.split(f"({self._special})", word):
                if part in self._special_ids:
                    special_ids[len(pre_tokens)] = self._special_ids[part]
                    pre_tokens.append(
                        b"?"
                    )  # Placeholder that encodes to exactly one id.
                    continue
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                for token, _ in pre_tokenizer.pre_tokenize_str(normalized):
                    pre_tokens.append(
                        token.translate(self._byte_of_char).encode("latin-1")
                    )
            offsets.append(len(pre_tokens))
        return pa.array(pre_tokens, pa.binary()), np.diff(offsets), special_ids
