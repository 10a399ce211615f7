"""Token ids of whole texts, with encoders loaded once in each Python process."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(1)
def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` vocabulary file, whose ids are in merge order.

    It gives the same ids as that library in about a fifth of the time.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    byte = byte_alphabet()
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def byte_bpe_ids(text: str | None, path: str) -> np.ndarray:
    """Ids of the whole text as 32-bit integers; none for a null or empty text.

    Strings of special tokens get their own ids. The fast encoder gives up on very long runs of white
    space; the library takes such a text.
    """
    try:
        return byte_bpe(path).encode_to_numpy(text or "", allowed_special="all").astype("<u4", copy=False)
    except ValueError:
        return np.array(library(path).encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(2)
def library(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


#: Letters that are one character each in any case and never change with their neighbours.
LETTER = "[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF\u0400-\u0481]"
PLAIN = re.compile(f"{LETTER}+")


class WordEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary that never joins across spaces, word by word.

    The vocabulary lower-cases letters, parts them from punctuation and marks the last id of each part.
    Capitals and closing punctuation are taken off first, so that they don't make new words. Ids of words
    are remembered while they are few enough. New words go through the library together:
    those of plain letters straight to its merges, others through all its steps, parted by its
    end-of-text token, which isolates them from one another.
    """

    def __init__(self, path: str, end_of_text: str = "<|endoftext|>", most_words: int = 1_000_000):
        self.tokenizer = library(path)
        self.end, self.end_id = end_of_text, self.tokenizer.token_to_id(end_of_text)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.most_words = {"": b""}, most_words

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; strings of special tokens get their ids."""
        if len(self.words) > self.most_words:
            self.words = {"": b""}
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        texts = pc.replace_substring(texts, "\n", " ")  # also a copy: ascii_lower garbles a slice of a longer array
        # Accents that follow a letter may join with one case only, and special tokens are told by case.
        texts = pc.if_else(pc.match_substring_regex(texts, "<\\||[\u0300-\u036F]"), texts, pc.ascii_lower(texts))
        texts = pc.replace_substring_regex(texts, f"({LETTER})([.,;:!?$#%&*)]+)( |$)", r"\1 \2 ")
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        different = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary.cast(pa.string()))
        different = pc.binary_join(different, " ")[0].as_py().split(" ") if len(texts) else []
        self._learn([word for word in different if word not in self.words])
        own = [self.words[word] for word in different]

        sizes = np.array([len(ids) // 4 for ids in own], np.int64)
        at = words.indices.to_numpy()
        ends = np.cumsum(sizes[at])
        shift = (np.cumsum(sizes) - sizes)[at] - (ends - sizes[at])
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, sizes[at])
        octets = np.frombuffer(b"".join(own), "<u4")[places].tobytes()
        edges = (np.r_[0, ends][split.offsets.to_numpy() - split.offsets[0].as_py()] * 4).tolist()
        return [octets[start:end] for start, end in zip(edges, edges[1:])]

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if PLAIN.fullmatch(word)]
        for at in range(0, len(plain), 1000):
            own = plain[at:at + 1000]
            ids = self.merges.encode_batch_fast([" ".join(own).lower()], add_special_tokens=False)[0].ids
            ids = np.array(ids, "<u4")
            self._remember(own, ids, np.flatnonzero(self.is_last[ids]) + 1, 0)
        others = [word for word in set(words).difference(plain) if "<|" not in word]
        for at in range(0, len(others), 1000):
            own = others[at:at + 1000]
            joined = "".join(word + self.end for word in own)
            ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids, "<u4")
            self._remember(own, ids, np.flatnonzero(ids == self.end_id), 1)
        for word in words:
            if "<|" in word:
                self.words[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Ids of each word end before its place in ``ends``; the next word's follow after ``gap`` ids."""
        octets, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist(), strict=True):
            self.words[word] = octets[start:end]
            start = end + gap * 4


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
