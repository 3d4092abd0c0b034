"""Packing of tokenized documents into training sequences of several lengths.

Documents go to tiers by token count.  Each tier packs its pieces into windows
of its own length, and gaps in longer windows are filled from shorter tiers,
cutting the last filler to fit.  Finished windows are dealt into step groups of
one length and equal token count, so every training step does the same work.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.merging import PairMerger
from quarry.llm.worker import once_per_worker, small_batches
from quarry.session import read_table

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 16_384
# Words are remembered in two halves; the older is dropped when the recent one has this many.
RECENT_WORDS = 140_000
SIDE_BY_SIDE = 5_000
LONGEST_MERGED = 24
CLOSING_SIGNS = b".,!?;:%$&#|"
UPPER_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# A tier is packed once it has this many windows' worth of tokens waiting.
WINDOWS_AT_ONCE = 64


class WordTokens:
    """Token ids of texts under a word-level pre-tokenizer, remembered word by word.

    The vocabulary ignores case and white space, and never merges letters with
    signs or across white space.  A text's ids are therefore its words' ids in a
    row, and a word's closing signs have ids of their own.  Texts that name
    special tokens go to the tokenizer whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.known: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}
        # Symbols are bytes, written as printable characters; a word's last one carries the word end.
        ids = self.tokenizer.get_vocab()
        shown = {b: chr(b) for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
        shown |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.inner, self.last = (np.array([ids.get(shown[b] + end, -1) for b in range(256)]) for end in ("", "</w>"))
        merges = [m.split(" ") if isinstance(m, str) else m for m in json.loads(definition)["model"]["merges"]]
        self.merger = PairMerger((ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(merges))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of plain lower-case letters, merged side by side."""
        lengths = np.array([len(w) for w in words])
        width = lengths.max()
        symbols = self.inner[np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), dtype=np.uint8)].reshape(-1, width)
        symbols[np.arange(width) >= lengths[:, None]] = -1
        symbols[np.arange(len(words)), lengths - 1] = self.last[[w[-1] for w in words]]
        return self.merger.merge(symbols, lengths)

    def _new(self, words: set[bytes]) -> set[bytes]:
        """The words without known ids; those in the older half move to the recent one."""
        missing = words.difference(self.known)
        new = missing.difference(self.older)
        met = missing - new
        self.known.update(zip(met, map(self.older.__getitem__, met)))
        return new

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words: plain letters by the merge rules, anything else by the tokenizer itself."""
        stems = {w: w.rstrip(CLOSING_SIGNS) for w in words}
        letters = {s for s in set(stems.values()) if len(s) <= LONGEST_MERGED and _is_plain(s)}
        order = sorted(self._new(letters), key=len)
        for i in range(0, len(order), SIDE_BY_SIDE):
            part = order[i : i + SIDE_BY_SIDE]
            self.known.update(zip(part, self._merge(part)))
        for word, stem in stems.items():
            if word not in self.known:
                end = word[len(stem) :]
                if stem in letters:
                    if end not in self.known:
                        self.known[end] = self._ids(end.decode())
                    self.known[word] = self.known[stem] + self.known[end]
                else:
                    self.known[word] = self._ids(word.decode())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        plain = [None if self.special.search(t) else t.encode("utf-8", "replace").translate(UPPER_TO_LOWER) for t in texts]
        if len(self.known) > RECENT_WORDS:
            self.older, self.known = self.known, {b"": b""}
        # Splitting twice is cheap, and only different words are held at once.
        seen: set[bytes] = set()
        for text in plain:
            seen.update((text or b"").split())
        self._learn(self._new(seen))
        known = self.known.__getitem__
        return [self._ids(t) if p is None else b"".join(map(known, p.split())) for t, p in zip(texts, plain)]


def _is_plain(word: bytes) -> bool:
    """Whether a word is letters only, in the form that the tokenizer's clean-up leaves as it is."""
    if word.isalpha():
        return True
    text = word.decode()
    return text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text)


class Piece(NamedTuple):
    """``length`` tokens of a document from ``start`` on; ``document`` is (id, its ids)."""

    length: int
    start: int
    document: tuple


class TierPacker:
    """Packs the pieces of one task; holds a bounded number of windows of each tier."""

    def __init__(self, tiers: Iterable[int]) -> None:
        self.tiers = sorted(tiers)
        self.waiting: list[list[Piece]] = [[] for _ in self.tiers]
        self.tokens = [0] * len(self.tiers)

    def _put(self, piece: Piece) -> None:
        tier = bisect_left(self.tiers, piece.length)
        self.waiting[tier].append(piece)
        self.tokens[tier] += piece.length

    def add(self, document: tuple, n_tokens: int) -> Iterator[list[Piece]]:
        """Route one document; yields the windows that this completes."""
        longest, start = self.tiers[-1], 0
        while n_tokens - start >= longest:
            yield [Piece(longest, start, document)]
            start += longest
        if start < n_tokens:
            self._put(Piece(n_tokens - start, start, document))
        for tier in reversed(range(len(self.tiers))):
            if self.tokens[tier] >= WINDOWS_AT_ONCE * self.tiers[tier]:
                yield from self._pack(tier)

    def _pack(self, tier: int) -> Iterator[list[Piece]]:
        """Best-fit decreasing over the waiting pieces; windows with a gap that nothing fills wait on."""
        size, pieces = self.tiers[tier], sorted(self.waiting[tier], key=lambda p: -p.length)
        self.waiting[tier], self.tokens[tier] = [], 0
        windows: list[list[Piece]] = []
        gaps: list[tuple[int, int]] = []
        for piece in pieces:
            at = bisect_left(gaps, (piece.length, -1))
            if at < len(gaps):
                gap, window = gaps.pop(at)
            else:
                gap, window = size, len(windows)
                windows.append([])
            windows[window].append(piece)
            insort(gaps, (gap - piece.length, window))
        for gap, window in gaps:
            filled = windows[window]
            gap -= self._fill(filled, gap, tier)
            if gap:
                for piece in filled:
                    self._put(piece)
            else:
                yield filled

    def _fill(self, window: list[Piece], gap: int, tier: int) -> int:
        """Close a gap with pieces of shorter tiers, longest first, cutting the last one to fit."""
        wanted = gap
        if sum(self.tokens[:tier]) < gap:
            return 0
        for shorter in reversed(range(tier)):
            while gap and self.waiting[shorter]:
                piece = self.waiting[shorter].pop()
                self.tokens[shorter] -= piece.length
                taken = min(gap, piece.length)
                window.append(piece._replace(length=taken))
                gap -= taken
                if taken < piece.length:
                    self._put(Piece(piece.length - taken, piece.start + taken, piece.document))
        return wanted - gap

    def finish(self) -> Iterator[list[Piece]]:
        """Pack what is left, then run the last pieces together and cut them at tier lengths."""
        for tier in reversed(range(len(self.tiers))):
            yield from self._pack(tier)
        rest = [piece for pieces in reversed(self.waiting) for piece in pieces]
        total = sum(piece.length for piece in rest)
        while total:
            size = next((t for t in reversed(self.tiers) if t <= total), total)
            window, gap = [], size
            while gap:
                piece = rest.pop()
                taken = min(gap, piece.length)
                window.append(piece._replace(length=taken))
                if taken < piece.length:
                    rest.append(Piece(piece.length - taken, piece.start + taken, piece.document))
                gap -= taken
            total -= size
            yield window


PIECE_COLUMNS = (
    "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, window bigint, step_group bigint"
)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    tiers: Iterable[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack whole texts; one row for each piece of a document.

    ``tokenizer`` is a tokenizer definition (JSON text).  Each document ends with
    ``end_id``; a null or empty text is that id alone.  ``window`` is the length
    its sequence is padded to.  Every task packs the rows it reads, without a
    shuffle, and leaves at most one padded sequence.  Sequences of one
    ``step_group`` have one length and, but for a task's last group of each
    length, ``step_tokens`` tokens together.  Sequence ids hold the partition
    number, so a task that runs again gives the same ids.  Repeated rows are
    packed as documents of their own; an empty table gives no rows.
    """
    key_type = documents.schema[id_column].dataType.simpleString()
    sizes = sorted(tiers)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = once_per_worker(f"words_{hash(tokenizer)}", lambda: WordTokens(tokenizer))
        packer, end = TierPacker(sizes), np.array([end_id], dtype="<u4").tobytes()
        first = TaskContext.get().partitionId() << 36
        made = [0] * (len(sizes) + 1)
        rows: list[tuple] = []

        def place(windows: Iterator[list[Piece]]) -> None:
            for window in windows:
                total, offset = sum(p.length for p in window), 0
                tier = bisect_left(sizes, total)
                group = made[tier] // max(1, step_tokens // sizes[tier]) * len(sizes) + tier
                for piece in window:
                    key, ids = piece.document
                    cut = ids[4 * piece.start : 4 * (piece.start + piece.length)]
                    rows.append((key, piece.start, piece.length, cut, len(ids) // 4, first + sum(made), offset, sizes[tier], first + group))
                    offset += piece.length
                made[tier] += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            kinds = [key, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            names = ["id", *(c.split()[0] for c in PIECE_COLUMNS.split(", "))]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        key = pa.int64()
        for batch in small_batches(batches, "text", 2 << 20):
            key = batch.schema.field("id").type
            ids = vocabulary.encode([t or "" for t in batch.column("text").to_pylist()])
            for document in zip(batch.column("id").to_pylist(), (i + end for i in ids)):
                place(packer.add(document, len(document[1]) // 4))
            if rows:
                yield flush()
        place(packer.finish())
        if rows:
            yield flush()

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(pack, f"id {key_type}, {PIECE_COLUMNS}").withColumnRenamed("id", id_column)


def read_tokenizer(tokenizers: str | None = None) -> str:
    """The word-level tokenizer definition in a folder of vocabulary files (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), read_tokenizer(tokenizers))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )
