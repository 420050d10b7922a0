"""Byte-pair encoding and decoding with a word-based public vocabulary.

Texts are normalized and cut into words. The words that a task has not met yet
are encoded together: their symbols lie in one flat array, and each round merges,
in every word, all occurrences of its pair of lowest rank, found by binary search
over the sorted keys of all mergeable pairs. Texts are then put together from
their words' ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pumpwatch.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
KNOWN_WORDS = 400_000


def character_class(kind: str, limit: int) -> str:
    """The characters below ``limit`` that match ``kind``, as ranges for a pattern's brackets.

    They are asked of the tokenizers library, whose Unicode tables can be newer
    than Python's.
    """
    every = "".join(chr(c) for c in range(limit) if not 0xD800 <= c < 0xE000)
    runs = Split(Regex(f"{kind}+"), "removed", invert=True).pre_tokenize_str(every)
    return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run, _ in runs)


@cache
def word_pattern(limit: int) -> re.Pattern:
    """Runs of letters, contractions, single digits, and runs of other visible characters.

    The pattern suits texts whose characters lie below ``limit``; the standard
    library's engine is several times faster on a short list of ranges.
    """
    letters, numbers = character_class(r"\p{L}", limit), character_class(r"\p{N}", limit)
    space = character_class(r"\s", limit)
    return re.compile(f"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|[{numbers}]|[^{space}{letters}{numbers}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    moved = {b: 256 + k for k, b in enumerate(others)}
    return [chr(moved.get(b, b)) for b in range(256)]


class WordEncoder:
    """Ids of words and texts under one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        ids = rules["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in rules["added_tokens"]}
        pieces = ids | self.specials
        self.pieces = np.empty(max(pieces.values()) + 1, dtype=object)
        self.pieces[list(pieces.values())] = list(pieces)
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols])
        self.final = np.array([ids[s + WORD_END] for s in symbols])
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in rules["model"]["merges"]])
        keys = merges[:, 0] << 32 | merges[:, 1]
        # Of a pair that is listed twice, the later rank holds.
        order = np.lexsort((-np.arange(len(keys)), keys))
        order = order[np.append(True, np.diff(keys[order]) != 0)]
        self.keys, self.rank, self.merged = keys[order], order, merges[order, 2]
        self.known: dict[str, tuple[str, str, int]] = {}

    @cached_property
    def special_pattern(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, end to end, and the n + 1 bounds between them."""
        raw = [w.encode() for w in words]
        bounds = np.cumsum([0, *map(len, raw)])
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        symbols[bounds[1:] - 1] = self.final[data[bounds[1:] - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(bounds))
        done_ids, done_words = [], []
        none = len(self.keys)
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, key), none - 1)
            fits = (self.keys[place] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(fits, self.rank[place], none), none)
            opens = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(opens, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, opens), sizes)
            over = least == none
            if over.any():
                done_ids.append(symbols[over])
                done_words.append(word[over])
            chosen = (rank == least) & ~over
            # Of overlapping pairs, as in "aaa", every other one counts from the left.
            begins = chosen & ~np.append(False, chosen[:-1])
            place_of = np.arange(len(chosen))
            since = place_of - np.maximum.accumulate(np.where(begins, place_of, 0))
            chosen &= since % 2 == 0
            at = np.flatnonzero(chosen)
            symbols[at] = self.merged[place[at]]
            stay = ~over
            stay[at + 1] = False
            symbols, word = symbols[stay], word[stay]
        if not done_ids:
            return np.zeros(0, np.int64), bounds
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return ids[order], np.searchsorted(word[order], np.arange(len(words) + 1))

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are new; the table starts afresh when it has grown too large."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for w in words if w not in self.known})
        ids, bounds = self.encode_words(new)
        names, pieces = ids.astype(str).tolist(), self.pieces[ids].tolist()
        bounds = bounds.tolist()
        self.known.update((w, (" ".join(names[a:b]), " ".join(pieces[a:b]), b - a))
                          for w, a, b in zip(new, bounds[:-1], bounds[1:], strict=True))

    def words_of(self, text: str) -> list[str]:
        """The words of a text; a special token in it is a word of its own."""
        if "<|" in text:
            parts = self.special_pattern.split(text)
            return [w for k, part in enumerate(parts)
                    for w in ([part] if k % 2 else self.plain_words(part))]
        return self.plain_words(text)

    @staticmethod
    def plain_words(text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # Letters are lowered one by one, so a final sigma is an ordinary one.
        text = text.replace("Σ", "σ").lower()
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return word_pattern(sys.maxunicode + 1).findall(text)
        return word_pattern(256).findall(text)

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[str, str, int]]:
        """Per text: its ids joined by spaces, the decoded text, and the number of ids."""
        self.known.update((s, (str(i), s, 1)) for s, i in self.specials.items())
        lists = [self.words_of(t) for t in texts]
        self.learn(w for words in lists for w in words)
        self.known.update((s, (str(i), s, 1)) for s, i in self.specials.items())
        for words in lists:
            if not words:
                yield "", "", 0
                continue
            ids, pieces, counts = zip(*map(self.known.__getitem__, words), strict=True)
            yield " ".join(ids), " ".join(pieces), sum(counts)


@cache
def encoder_of(path: str) -> WordEncoder:
    """One encoder, with the words it knows, per Python worker."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, path: str, text: str = "text", digests: bool = False) -> DataFrame:
    """Add ``n_tokens``, ``ids`` (decimal, joined by spaces) and ``decoded`` to every row.

    A null text is encoded as the empty one. With ``digests``, the two strings are
    replaced by their SHA-256 in hexadecimal, ``ids_sha256`` and ``decoded_sha256``,
    so that they need not leave the task. Columns of the input with the added
    names are replaced. ``path`` must be readable by every executor.
    """
    added = ["n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added])
    schema = T.StructType([*docs.schema.fields, T.StructField(added[0], T.LongType()),
                           *[T.StructField(name, T.StringType()) for name in added[1:]]])

    def finish(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest() if digests else value

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(path)
        for rows in batches:
            for at in range(0, len(rows), 500):
                some = rows.slice(at, 500)
                out = [(count, finish(ids), finish(decoded)) for ids, decoded, count
                       in encoder.encode_texts([t or "" for t in some.column(text).to_pylist()])]
                counts, ids, decoded = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                     pa.array(decoded, pa.string())], names=[*some.schema.names, *added])

    return docs.mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document.

    ``tokenizers`` is the folder of vocabulary files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return encode_documents(docs, path, digests=True).drop("text")
