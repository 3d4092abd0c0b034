"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by score.  The best
pair is merged first, ties going to the leftmost, and each merge puts its new
neighbours on the agenda.  Characters that no piece covers fall back to bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.merging import PairMerger
from quarry.llm.worker import once_per_worker, small_batches
from quarry.session import read_table

SPACE = "▁"
CACHED_UNITS = 400_000
SHORT_UNIT = 24
SIDE_BY_SIDE = 2_000


class MergeVocabulary:
    """A merge-type SentencePiece model: its pieces, their scores and the library's own encoder.

    Raises ``ValueError`` for models of another type, or that rewrite text
    beyond marking spaces.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normalizer = spec.normalizer_spec
        kinds = {p.type for p in spec.pieces}
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or kinds & {4, 5}:
            raise ValueError("a merge-type vocabulary with byte fallback is needed")
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix:
            raise ValueError("the vocabulary must leave text as it is, with a space in front")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cost = {p.piece: -p.score for p in spec.pieces if p.type == 1}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == 1}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.first_id, self.last_id = self.library.bos_id(), self.library.eos_id()
        # A text may be cut where no piece reaches across: before a run of spaces, and around line ends.
        crossing = [p for p in self.ids if SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1)]
        self.whole = bool(crossing)
        self.units = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}\n]+|{SPACE}*\n|{SPACE}+", re.DOTALL)
        self.surface = [b""] * len(spec.pieces)
        for i, p in enumerate(spec.pieces):
            if p.type == 1:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        self.surface[self.library.unk_id()] = " ⁇ ".encode()
        self.known: dict[str, bytes] = {}
        self.character_ids = np.full(max((ord(p) for p in self.ids if len(p) == 1), default=0) + 2, -1, dtype=np.int32)
        self.characters = {p for p in self.ids if len(p) == 1}
        for p, i in self.ids.items():
            if len(p) == 1:
                self.character_ids[ord(p)] = i
        levels = {cost: rank for rank, cost in enumerate(sorted(set(self.cost.values())))}
        self.merger = PairMerger(
            (self.ids[p[:i]], self.ids[p[i:]], levels[self.cost[p]], self.ids[p])
            for p in self.ids
            for i in range(1, len(p))
            if p[:i] in self.ids and p[i:] in self.ids
        )

    def merge(self, unit: str) -> bytes:
        """Ids of one stretch of text, of any length, in which spaces are already marked."""
        found: list[int] = []
        for symbol in self._merge_symbols(unit):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found.extend([self.byte_ids[b] for b in symbol.encode()])
        return array("I", found).tobytes()

    def merge_many(self, units: list[str]) -> list[bytes]:
        """Ids of many short stretches, merged side by side."""
        width = max(map(len, units))
        characters = np.array(units, dtype=f"U{width}").view(np.uint32).reshape(len(units), width)
        symbols = self.character_ids[np.minimum(characters, len(self.character_ids) - 1)]
        return self.merger.merge(symbols, np.array([len(u) for u in units]))

    def _merge_symbols(self, unit: str) -> list[str]:
        symbols: list[str | None] = list(unit)
        last, cost = len(symbols), self.cost
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        agenda = [(cost[a + b], i, i + 1, a + b) for i, (a, b) in enumerate(zip(unit, unit[1:])) if a + b in cost]
        heapify(agenda)
        while agenda:
            _, left, right, merged = heappop(agenda)
            if symbols[left] is None or symbols[right] is None or len(symbols[left]) + len(symbols[right]) != len(merged):
                continue
            symbols[left], symbols[right] = merged, None
            after[left] = follower = after[right]
            if follower < last:
                before[follower] = left
                if (pair := merged + symbols[follower]) in cost:
                    heappush(agenda, (cost[pair], left, follower, pair))
            if (leader := before[left]) >= 0 and (pair := symbols[leader] + merged) in cost:
                heappush(agenda, (cost[pair], leader, left, pair))
        return [symbol for symbol in symbols if symbol is not None]

    def split(self, marked: str) -> list[str]:
        """Cut a marked text into stretches that no piece reaches across."""
        if self.whole or "\0" in marked or SPACE * 2 in marked or SPACE + "\n" in marked:
            return self.units.findall(marked)
        return marked.replace("\n", "\0\n\0").replace(SPACE, "\0" + SPACE).split("\0")[1:]

    def learn(self, units: set[str]) -> None:
        """Encode new units and check them against the library in one call.

        Line ends never merge with anything, so the units joined by them give
        the library one text whose ids must be the units' ids, joined likewise.
        A unit on which the two differ is an error that names it.
        """
        short = sorted((u for u in units if 1 < len(u) <= SHORT_UNIT and self.characters.issuperset(u)), key=len)
        order = [*short, *units.difference(short)]
        encoded = [ids for i in range(0, len(short), SIDE_BY_SIDE) for ids in self.merge_many(short[i : i + SIDE_BY_SIDE])]
        encoded += [self.merge(u) for u in order[len(short) :]]
        line_end, plain = self.merge("\n"), [u.replace(SPACE, " ") for u in order]
        lead = self.merge(SPACE) + line_end
        if array("I", self.library.encode("\n" + "\n".join(plain))).tobytes() != lead + line_end.join(encoded):
            for text, ids in zip(plain, encoded):
                if array("I", self.library.encode("\n" + text)).tobytes()[len(lead) :] != ids:
                    raise ValueError(f"the merge rules encode {text!r} unlike the library")
        self.known.update(zip(order, encoded))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end ids, as little-endian unsigned 32-bit integers."""
        split = [self.split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        known, first, last = self.known, array("I", [self.first_id]).tobytes(), array("I", [self.last_id]).tobytes()
        if new := set().union(*split).difference(known):
            if len(known) + len(new) > CACHED_UNITS:
                known.clear()
                new = set().union(*split)
            self.learn(new)
        return [first + b"".join([known[u] for u in units]) + last for units in split]

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids: control ids vanish, and so does the space put in front."""
        surface = self.surface
        text = b"".join([surface[i] for i in memoryview(ids).cast("I")])
        return text.removeprefix(b" ").decode("utf-8", "replace")


def encode_and_decode(documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each whole text and decode its ids again.

    Returns the id column as it is, ``n_tokens``, ``ids`` (binary, little-endian
    unsigned 32-bit) and ``decoded``.  A null or empty text has the begin and
    end ids only and decodes to an empty text.  Repeated rows each give a row;
    other columns play no part; an empty table gives no rows.
    """
    key_type = documents.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = once_per_worker(f"pieces_{hash(model)}", lambda: MergeVocabulary(model))
        for batch in small_batches(batches, "text", 4 << 20):
            ids = vocabulary.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([vocabulary.decode(i) for i in ids], pa.string()),
                ],
                ["id", "n_tokens", "ids", "decoded"],
            )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"id {key_type}, n_tokens bigint, ids binary, decoded string").withColumnRenamed("id", id_column)


def document_piece_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, id digest and decoded-text digest of every document.

    ``tokenizers`` is the folder of vocabulary files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = encode_and_decode(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")
    )
