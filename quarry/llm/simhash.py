"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments.  Of at most two differing
bits, one segment has none, and its neighbour has at most two.  The Golay code
maps every 23-bit word to a codeword within three bits, so two segments within
two bits share a codeword that lies near a common neighbour.  A key is
therefore one exact segment with one codeword index of the next segment:
fingerprints within two bits always share a key, others rarely do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.worker import small_batches
from quarry.session import read_table, require_checkpoint_dir

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Keys shared by more fingerprints than this are compared by shared one-bit neighbours instead of in pairs.
PAIRED_KEY_SIZE = 16
GENERATOR = 0b101011100011
UPPER_TO_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: a bit is set if over half the shingle hashes have it."""
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "replace").translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(shingle_words)))]
    hashes = np.frombuffer(b"".join([xxh64_digest(s, SEED) for s in shingles]), dtype=np.uint8).reshape(-1, 8)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    counts = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ bits for k in range(8)])
    return int.from_bytes(np.packbits(2 * counts > len(shingles)).tobytes(), "big")


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial of the binary Golay code."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def error_patterns() -> np.ndarray:
    """The bits, three at most, that separate a word from its codeword, by the word's remainder."""
    single = np.concatenate([[0], 1 << np.arange(23)])
    patterns = np.unique(single[:, None, None] | single[:, None] | single)
    errors = np.zeros(1 << 11, dtype=np.int64)
    errors[remainders(patterns)] = patterns
    return errors


def codeword_keys(segments: np.ndarray) -> np.ndarray:
    """Codeword indices (12 bits) near each segment: those of the word and of its 23 one-bit neighbours.

    Repeats are set to -1; one or six different indices remain.
    """
    single = np.concatenate([[0], 1 << np.arange(23)])
    errors = error_patterns()[remainders(segments)[:, None] ^ remainders(single)]
    near = (segments[:, None] ^ single ^ errors) >> 11
    near.sort(axis=1)
    near[:, 1:] = np.where(near[:, 1:] == near[:, :-1], -1, near[:, 1:])
    return near


def search_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: an exact segment joined with each codeword index of the next one."""
    cut = [(fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for k, exact in enumerate(cut):
        near = codeword_keys(cut[(k + 1) % len(cut)])
        row, column = np.nonzero(near >= 0)
        rows.append(row)
        keys.append(k << 40 | exact[row] << 12 | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def add_fingerprints(documents: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """(id, ``bits``): the fingerprint of each whole text as a signed long."""
    key_type = documents.schema[id_column].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], ["id", "bits"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(hashed, f"id {key_type}, bits bigint")


def fingerprint_links(fingerprints: DataFrame, paired_key_size: int = PAIRED_KEY_SIZE) -> DataFrame:
    """Links (``a``, ``b``) that join all different fingerprints at two or fewer differing bits.

    Fingerprints that share a key with few others are joined on it and verified.
    A key with many fingerprints would give pairs by the square; each of its
    fingerprints lists itself and its 64 one-bit neighbours instead.  Two that
    list the same word are within two bits, and at most 65 can do so.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            for i in range(0, len(bits), 10_000):
                part = bits[i : i + 10_000]
                rows, keys = search_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(part[rows]), pa.array(keys)], ["bits", "key"])

    keys = fingerprints.select("bits").mapInArrow(keyed, "bits bigint, key bigint").checkpoint()
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    few = keys.join(shared.where(F.col("n") <= paired_key_size), "key").select("key", "bits")
    pairs = (
        few.select("key", F.col("bits").alias("a"))
        .join(few.select("key", F.col("bits").alias("b")), "key")
        .where("a < b")
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
        .select("a", "b")
    )
    many = keys.join(shared.where(F.col("n") > paired_key_size), "key").select("bits").distinct()
    masks = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("bigint") for i in range(64)))
    listed = many.select("bits", F.explode(masks).alias("mask")).select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("word"))
    met = listed.groupBy("word").agg(F.min("bits").alias("a"), F.collect_list("bits").alias("all")).where(F.size("all") > 1)
    return pairs.union(met.select("a", F.explode("all").alias("b")).where("a != b")).distinct()


def similar_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns the id column, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group.  Texts of the same
    fingerprint are handled as one, however many there are.  Texts without a
    word, null ones included, have fingerprint zero.  Repeated rows each give a
    row; a null id counts as larger than any other.
    """
    require_checkpoint_dir(documents.sparkSession)
    hashed = add_fingerprints(documents, shingle_words, id_column, text_column).checkpoint()
    distinct = hashed.groupBy("bits").agg(F.min("id").alias("first_id"))
    linked = connected_components(fingerprint_links(distinct))
    rooted = distinct.join(linked.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root")
    )
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("bits", "component_id")
    return hashed.join(groups, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group at two or fewer differing bits."""
    return similar_groups(read_table(spark, folder, "documents"))
