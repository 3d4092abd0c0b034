"""Token counts of whole texts, mostly without tokenizing them.

A vocabulary holds many strings that encode alone as a single token.  They are
found once, before the job starts, by asking the tokenizer about each.  In a
text, every pre-token among them counts one at sight; only the others go through
the merge rules.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.worker import once_per_worker, small_batches
from quarry.session import read_table

WORD_END = "</w>"
CACHED_PIECES = 400_000
TOKEN_LIMIT = 2048
UPPER_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# The pre-tokenizer's pattern, as it acts on lower-case ASCII text without white space.
ASCII_PRE_TOKENS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


def printable_bytes() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def load_tokenizer(definition: str):
    """The tokenizer of a definition (JSON text), running in the calling thread alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def single_token_words(definition: str) -> frozenset[bytes]:
    """Words that are one token when they stand alone, proven by encoding each vocabulary string."""
    tokenizer = load_tokenizer(definition)
    byte_of = {c: b for b, c in printable_bytes().items()}
    words = []
    for entry in tokenizer.get_vocab():
        if entry.endswith(WORD_END) and all(c in byte_of for c in entry[: -len(WORD_END)]):
            word = bytes(byte_of[c] for c in entry[: -len(WORD_END)])
            if word.decode("utf-8", "ignore").encode() == word:
                words.append(word)
    encoded = tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)
    return frozenset(word for word, e in zip(words, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of a bounded number of pieces.

    A piece is what stands between ASCII white space.  No token reaches across
    it, and letter case does not matter to the vocabulary.
    """

    def __init__(self, definition: str, singles: frozenset[bytes]) -> None:
        self.tokenizer = load_tokenizer(definition)
        specials = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(specials) or r"(?!)")
        self.singles = singles
        self.shown = printable_bytes()
        self.known: dict[bytes, int] = dict.fromkeys(singles, 1)

    def _merged(self, word: bytes) -> int:
        """Tokens that the merge rules leave of one pre-token."""
        return len(self.tokenizer.model.tokenize(word.decode("latin-1").translate(self.shown)))

    def _count_piece(self, piece: bytes) -> int:
        if piece.isascii():
            words = ASCII_PRE_TOKENS.findall(piece)
        else:
            text = piece.decode()
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                words = [piece]
            else:
                return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(1 if w in self.singles else self._merged(w) for w in words)

    def count(self, text: str) -> int:
        """Tokens of a whole text; one that names special tokens goes to the tokenizer as it is."""
        if self.special.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        known = self.known
        pieces = text.encode("utf-8", "replace").translate(UPPER_TO_LOWER).split()
        for piece in set(pieces).difference(known):
            if len(known) >= CACHED_PIECES + len(self.singles):
                known = self.known = dict.fromkeys(self.singles, 1)
                return self._count_by_itself(pieces)
            known[piece] = self._count_piece(piece)
        return sum(map(known.__getitem__, pieces))

    def _count_by_itself(self, pieces: list[bytes]) -> int:
        """Counts for one text only, for when the remembered ones were just dropped."""
        own = {p: 1 if p in self.singles else self._count_piece(p) for p in set(pieces)}
        return sum(map(own.__getitem__, pieces))


def count_tokens(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``n_bytes``, ``n_tokens``) of each row's whole text, equal to the tokenizer's own count.

    A null or empty text has no bytes and no tokens.  Repeated rows each have
    their count, an empty table gives no rows, and other columns are left out.
    Rows never move between tasks, and a task holds one batch of texts.
    """
    singles = documents.sparkSession.sparkContext.broadcast(single_token_words(definition))
    key_type = documents.schema[id_column].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_per_worker(f"token_counts_{hash(definition)}", lambda: TokenCounter(definition, singles.value))
        for batch in small_batches(batches, "text", 2 << 20):
            n = pa.array([counter.count(t) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), n], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    return rows.mapInArrow(count, f"id {key_type}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``tokenizers`` is a folder of vocabulary files (default: TOKENIZER_DIR).
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    counts = count_tokens(read_table(spark, folder, "documents"), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
