"""Byte-pair encoding and decoding with a published byte-level vocabulary.

The distinct words of many texts are encoded together. In order, neighbouring words share
prefixes, as in a trie that is walked depth first, and each prefix is handled once: its state
is the last token of its encoding, since what comes before that token is the encoding of a
shorter prefix. A token can end a prefix if byte-pair merging leaves the border between it and
the token before it alone; exactly one token passes, so every word's ids follow from the states.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tavola.functions.tasks import ship_by_value

ship_by_value(__name__)

# How byte-level vocabularies cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_ITEMS = 500_000
WORD_MEMO = 300_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, their merges and the special tokens of a tokenizer file."""

    def __init__(self, path: str | Path):
        content = json.loads(Path(path).read_text(encoding="utf-8"))
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in content["model"]["vocab"].items() if t not in self.special}
        self.text = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = (as_bytes(t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b, whole = self.ids[left], self.ids[right], self.ids[left + right]
            self.merge_rank[a, b] = rank
            self.parts.setdefault(whole, (a, b, rank))
        self.longest = max(map(len, self.ids))
        for token, i in list(self.ids.items()):
            if len(token) > 1 and not (i in self.parts and self.border_holds(*self.parts[i])):
                del self.ids[token]  # merging never yields it

    def _growth(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` as it is merged, each with the rank that ends it."""
        steps, until = [], math.inf
        while True:
            steps.append((token, until))
            if token not in self.parts:
                return steps[::-1]
            until, token = self.parts[token][2], self.parts[token][side]

    def border_holds(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether merging the bytes of two adjacent tokens leaves the border between them alone,
        at least in the merges of a rank under ``before``."""
        ours, theirs = self._growth(left, 1), self._growth(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ours[i], theirs[j]
            rank = self.merge_rank.get((a, b), math.inf)
            if rank < before and rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == math.inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1


class Encoder:
    """Encodes words and remembers what it has learnt about them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words: dict[str, bytes] = {}
        self.borders: dict[int, bool] = {}
        self.four = {i: i.to_bytes(4, "little") for i in vocabulary.text}
        self.pattern = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def _learn(self, words: Iterable[str]) -> None:
        ids, longest, borders = self.vocabulary.ids, self.vocabulary.longest, self.borders
        holds = self.vocabulary.border_holds
        before, last, began = b"", [0], [0]  # the last token of each prefix and where it starts
        for word, text in sorted([(w.encode("utf-8", "replace"), w) for w in words]):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:], began[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                grown = began[-1]  # most often the last token grows or a new one starts behind it
                for start in (*range(grown, end), *range(grown - 1, max(end - longest, 0) - 1, -1)):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start] << 32 | token
                        fits = borders.get(pair)
                        if fits is None:
                            fits = borders[pair] = holds(last[start], token)
                        if not fits:
                            continue
                    last.append(token)
                    began.append(start)
                    break
            tokens, end = [], len(word)
            while end:
                tokens.append(self.four[last[end]])
                end = began[end]
            self.words[text] = b"".join(reversed(tokens))
            before = word

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, four little-endian bytes each. Null encodes as an empty text."""
        split = []
        for text in texts:
            pieces = self.specials.split(text or "") if self.specials else [text or ""]
            split.append([self.pattern.findall(p) if n % 2 == 0 else p for n, p in enumerate(pieces)])
        if len(self.words) > WORD_MEMO:
            self.words.clear()
        if len(self.borders) > WORD_MEMO:
            self.borders.clear()
        self._learn({w for pieces in split for ws in pieces[::2] for w in ws} - self.words.keys())
        known, special, four = self.words, self.vocabulary.special, self.four
        return [b"".join([b"".join(map(known.__getitem__, p)) if n % 2 == 0 else four[special[p]]
                          for n, p in enumerate(pieces)]) for pieces in split]


def _chunks(values: pa.Array) -> Iterator[list]:
    """The texts or ids in runs of about ``CHUNK_ITEMS`` characters or bytes.

    Only a run at a time becomes Python objects, so memory does not grow with the length of a batch's texts.
    """
    chunk, items = [], 0
    for held in values:
        value = held.as_py()
        chunk.append(value)
        items += len(value or "")
        if items > CHUNK_ITEMS:
            yield chunk
            chunk, items = [], 0
    if chunk:
        yield chunk


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """An encoder for a tokenizer file, for use in tasks; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    encoder = Encoder(Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return spark.sparkContext.broadcast({"packed": cloudpickle.dumps(encoder)})


def _encoder(vocabulary: Broadcast) -> Encoder:
    """The worker's own encoder, which it keeps from one task to the next with all it has learnt."""
    held = vocabulary.value
    if "encoder" not in held:
        held["encoder"] = cloudpickle.loads(held["packed"])
    return held["encoder"]


def encode(vocabulary: Broadcast, text: str = "text") -> Column:
    """Token ids of whole texts as binary, four little-endian bytes each.

    Strings of special tokens become those tokens. Null encodes as an empty text.
    """

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary)
        for texts in batches:
            for chunk in _chunks(texts):
                yield pa.array(encoder.encode(chunk), pa.binary())

    return token_ids(F.col(text))


def _text_of(vocabulary: Vocabulary, ids: bytes | None) -> str:
    return b"".join(map(vocabulary.text.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")


def encode_and_check(vocabulary: Broadcast, text: str = "text") -> Column:
    """A struct of a text's ``ids``, as :func:`encode` gives them, and whether they decode to it (``lossless``).

    One pass needs one Python worker for each task, where encoding and then decoding needs two.
    """

    @F.arrow_udf("ids binary, lossless boolean")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary)
        for texts in batches:
            for chunk in _chunks(texts):
                ids = encoder.encode(chunk)
                lossless = [_text_of(encoder.vocabulary, i) == (t or "") for i, t in zip(ids, chunk)]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(lossless, pa.bool_())], ["ids", "lossless"])

    return checked(F.col(text))


def decode(vocabulary: Broadcast, ids: str = "ids") -> Column:
    """Texts of token ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def token_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _encoder(vocabulary).vocabulary
        for codes in batches:
            for chunk in _chunks(codes):
                yield pa.array([_text_of(known, c) for c in chunk], pa.string())

    return token_text(F.col(ids))
