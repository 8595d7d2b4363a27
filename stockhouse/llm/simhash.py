"""Groups of near-duplicate documents by SimHash fingerprints. Built-in functions find all links.

Two fingerprints within ``radius`` bits of each other have a value halfway between them. So every
distinct fingerprint emits all *variants* within half the radius, and those that meet in the middle
are verified. Copies share one fingerprint, and no variant can be emitted by more fingerprints than
each of them has variants. The shuffle therefore has no heavy key, whatever the corpus.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockhouse.llm.batches import map_blocks
from stockhouse.llm.documents import DOC_KEY, select_keyed_text, exclude_documents
from stockhouse.operators.components import find_component_roots
from stockhouse.operators.joins import lookup_join
from stockhouse.session import get_shuffle_partitions
from stockhouse.sources.scratch import materialize

_BITS = 64
_SEED = 42
_VOTE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """Texts are linked if the fingerprints of their word shingles differ in ``radius`` bits or fewer.

    A fingerprint has 65 variants at a radius of 1 or 2, and 2081 at 3 or 4.
    """

    shingle_words: int = 5
    radius: int = 2

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius <= _BITS:
            raise ValueError(
                f"a shingle has at least one word, and the radius lies from 0 to {_BITS}"
            )


def simhash_groups(
    docs: DataFrame, closeness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Each document's ``KEY``, ``fingerprint`` and ``component_id``, the smallest id that its links can reach.

    Null and wordless texts have the fingerprint 0, and are linked like any others. Repeated rows give
    one row, and rows without an id none. Two texts under one id are grouped independently. Texts of
    any length count whole, other columns are ignored, and no documents give no rows.
    """
    prints = materialize(fingerprints(docs, closeness.shingle_words))
    classes = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    roots = find_component_roots(
        find_hamming_pairs(classes.select("fingerprint"), closeness.radius)
    )

    linked = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    merged = lookup_join(roots, smallest, ["root"]).select(
        F.col("node").alias("fingerprint"), "smallest"
    )
    components = classes.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return lookup_join(prints, materialize(components), ["fingerprint"])


def drop_simhash_duplicates(
    docs: DataFrame, closeness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the rows that bear the smallest id of their group, repeats included, and all rows without an id."""
    later = simhash_groups(docs, closeness).filter("doc_id != component_id")
    return exclude_documents(docs, materialize(later.select(*DOC_KEY)))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each document's ``KEY`` and ``fingerprint``: the bits that are set in over half of its shingles' hashes.

    Words lie between ASCII white space and have A to Z in lower case. A shingle is its words joined by
    spaces, and counts as often as it occurs; too few words for one are one together. The hash is XXH64
    with the seed 42.
    """

    def of_block(block: pa.RecordBatch) -> pa.RecordBatch:
        prints = [
            _compute_fingerprint(text, shingle_words)
            for text in block["text"].cast(pa.binary()).to_pylist()
        ]
        return block.select(DOC_KEY).append_column(
            "fingerprint", pa.array(prints, pa.int64())
        )

    return map_blocks(
        select_keyed_text(docs),
        of_block,
        "doc_id long, text_hash long, fingerprint long",
    ).distinct()


def find_hamming_pairs(distinct_prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints within the radius, enough to connect whatever all such pairs would.

    Those that meet at a variant are paired only with the one nearest to it. Halfway between two close
    fingerprints, that one is within the radius of both.
    """
    spread = distinct_prints.repartition(
        get_shuffle_partitions(distinct_prints.sparkSession), "fingerprint"
    )
    variants = _generate_bit_variants(spread, flips=(radius + 1) // 2)
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant")))
    nearest_first = Window.partitionBy("variant").orderBy(distance, "fingerprint")
    nearest = F.first("fingerprint").over(
        nearest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    colliding = variants.select(
        nearest.alias("a"), F.col("fingerprint").alias("b")
    ).filter("a != b")
    pairs = colliding.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def to_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.format_string("%016x", fingerprint)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[skipped:] for skipped in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = np.zeros(_BITS, np.int64)
    for first in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[first : first + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _generate_bit_variants(prints: DataFrame, flips: int) -> DataFrame:
    """Each ``fingerprint`` with every ``variant`` that differs in at most that many bits, once.

    Each step flips a bit below the one before. The position -1 flips nothing, and only itself lies below it.
    """
    variants = prints.select(
        "fingerprint", F.col("fingerprint").alias("variant"), F.lit(_BITS).alias("bit")
    )
    lower_bits = F.sequence(F.lit(-1), F.greatest(F.col("bit") - 1, F.lit(-1)))
    flipped = F.expr("if(bit < 0, variant, variant ^ shiftleft(1L, bit))")
    for _ in range(flips):
        variants = variants.withColumn("bit", F.explode(lower_bits)).withColumn(
            "variant", flipped
        )
    return variants.drop("bit")
