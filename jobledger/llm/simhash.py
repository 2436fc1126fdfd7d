"""SimHash near-duplicates: fingerprints that share a Golay key are compared bit by bit.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. With two wrong bits in all,
one segment is free of errors, and the Golay keys of the next one still agree. So each
fingerprint gets up to 18 keys, and two that are near share one of them.

A family of many thousand near copies can crowd a key, and comparing all pairs in it would cost
the square of its size. Members of crowded keys are linked in another exact way: two
fingerprints differ in two bits or fewer just when some value lies within one bit of both, so
they are grouped under all values one bit away, and each group is linked to its lowest member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from jobledger.llm.golay import BITS, tolerant_keys
from jobledger.llm.tables import keyed_texts, stored
from jobledger.llm.text_arrays import LOWER, text_bytes
from jobledger.operators.components import components

SHINGLE_SEED = 42
#: Fingerprints that may share a key before they are no longer compared in pairs.
PAIRED_FINGERPRINTS = 50


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one lower-cased text; 0 if it has no words."""
    words = text.split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    starts, last = np.concatenate([[0], ends[:-1]]), ends - 1
    n = max(1, len(words) - shingle_words + 1)
    stops = last[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SHINGLE_SEED) for a, b in zip(starts[:n].tolist(), stops.tolist())]
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 15):
        part = np.array(hashes[at : at + (1 << 15)], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            values = [fingerprint(LOWER[data[a:b]].tobytes(), shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return run


def _segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each error-free segment and each nearby codeword of the segment after it."""
    for batch in batches:
        column = batch["fingerprint"]
        values = column.to_numpy().view(np.uint64)
        for first in range(0, len(values), 1 << 14):
            part = values[first : first + (1 << 14)]
            mask = np.uint64((1 << BITS) - 1)
            segments = [(part >> np.uint64(BITS * at) & mask).astype(np.int64) for at in range(3)]
            for at in range(3):
                near = tolerant_keys(segments[(at + 1) % 3])
                row, place = np.nonzero(near >= 0)
                keys = (at << BITS | segments[at][row]) << 12 | near[row, place]
                taken = batch.take(pa.array(first + row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(keys)], ["node", "fingerprint", "key"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (``high``, ``low``) that join all fingerprints two bits apart or less.

    ``prints`` has distinct ``fingerprint`` values and the ``node`` that stands for each.
    """
    kind = prints.schema["node"].dataType.simpleString()
    keyed = prints.select("node", "fingerprint").mapInArrow(_segment_keys, f"node {kind}, fingerprint long, key long")
    keys = stored(keyed, "simhash-keys")
    sizes = stored(keys.groupBy("key").count().where("count > 1"), "simhash-key-sizes")
    paired = keys.join(sizes.where(F.col("count") <= PAIRED_FINGERPRINTS).select("key"), "key")
    one, other = (paired.select("key", *[F.col(name).alias(f"{name}_{n}") for name in ("node", "fingerprint")]) for n in (1, 2))
    compared = (
        one.join(other, "key")
        .where("node_1 < node_2 and bit_count(fingerprint_1 ^ fingerprint_2) <= 2")
        .select(F.col("node_2").alias("high"), F.col("node_1").alias("low"))
    )
    crowded = keys.join(sizes.where(F.col("count") > PAIRED_FINGERPRINTS).select("key"), "key").select("node", "fingerprint").distinct()
    return compared.unionByName(_neighbour_links(crowded)).distinct()


def _neighbour_links(prints: DataFrame) -> DataFrame:
    """The same links, through values one bit away and the lowest member of each."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(64)])
    around = (
        prints.select("node", "fingerprint", F.explode(flips).alias("flip"))
        .select("node", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    )
    around = stored(around, "simhash-neighbours")
    lowest = around.groupBy("value").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    lowest = stored(lowest.select("value", "low"), "simhash-lowest")
    return around.join(lowest, "value").where("node > low").select(F.col("node").alias("high"), "low")


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a text with fewer
    words than a shingle is one shingle, and one without words (null or empty) has
    fingerprint 0. Documents link when their fingerprints differ in ``max_bits`` bits or
    fewer (0 or 2), and a group is all that links reach. Documents with a null id get a
    fingerprint but stand for no group.

    Returns ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` (the smallest id
    of the group), one row per input row.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    prints = stored(
        texts.select("doc_id", "text").mapInArrow(_fingerprints(shingle_words), f"doc_id {kind}, fingerprint long"),
        "simhash",
    )
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    if max_bits:
        nodes = stored(nodes, "simhash-nodes")
        roots = components(fingerprint_links(nodes.where("node is not null")))
        nodes = nodes.join(roots, "node", "left")
    else:
        nodes = nodes.withColumn("component", F.col("node"))
    groups = nodes.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
