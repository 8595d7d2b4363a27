"""Cluster near-duplicate documents with an exact Jaccard similarity join on parity sketches.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Matching sketches differ in at most ``tolerance`` blocks, so a sketch with more exclusive blocks than
   that has no match. This prunes most of a corpus in one compact shuffle.
3. Prefix filtering: with blocks ordered rarest first, matching sketches must share one of their first
   ``tolerance + 1`` (pigeonhole principle). Those that do are *neighbours*; common passages rarely fall
   within the prefix.
4. Neighbourhoods are verified in tiles of bounded size, first by Hamming distance and then exactly. A tile
   emits only enough links to connect its components, so a large near-duplicate cluster takes linear work.
5. In multi-chunk neighbourhoods, members with too many exclusive shingles are pruned. This eliminates,
   in linear work, pages that share a template but fall below the similarity threshold.
6. The remaining members are compared across chunks using only folded sketches. Text is shuffled only to
   the tiles where the Hamming distance still allows a match.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stockhouse.llm.batches import (
    Batches,
    binary_slices,
    map_batches,
    map_blocks,
    mix_hashes,
    to_bytes_and_offsets,
    run_starts,
    iter_text_blocks,
)
from stockhouse.llm.documents import (
    DOC_KEY,
    fetch_documents,
    select_keyed_text,
    split_by_ids,
    text_or_empty,
    unique_column_name,
)
from stockhouse.llm.parity_sketch import (
    Similarity,
    Sketches,
    fold_sketch,
    may_link,
    shingle_sets,
    spanning_links,
)
from stockhouse.operators.components import find_component_roots
from stockhouse.operators.joins import lookup_join
from stockhouse.session import get_shuffle_partitions
from stockhouse.sources.scratch import materialize, materialize_with_metrics

# Target number of shingles per chunk; a tile holds one or two chunks. Each document counts as at least 256.
CHUNK_SHINGLES = 2**19
_MIN_SHINGLES = 256
# About this many members of a neighbourhood are replicated to all its chunks to connect their components.
_SHARED_MEMBERS = 8
_KEYS_PER_BUCKET = 1_000_000
_MULTIPLE_OWNERS = 0

# Parallel arrays of key hashes and the ids of the sketches that contain them.
_OwnedKeys = tuple[np.ndarray, np.ndarray]

_PROFILE_SCHEMA = """
    doc_id long, text_hash long, n_shingles long, fingerprint binary,
    sketches array<struct<sketch: long, band: long, tolerance: long, filled: long>>
"""


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row with a non-null id.

    ``component_id`` is the smallest id in the connected component. Words are split on ASCII whitespace,
    with A-Z lowercased, and shingles are compared by 64-bit hash. A text without words has an empty
    shingle set and matches nothing. Rows that share an id are in the same component. Other columns
    are ignored.
    """
    profiles = map_blocks(
        select_keyed_text(docs),
        lambda block: _build_profiles(block, similarity),
        _PROFILE_SCHEMA,
    )
    filled_blocks = F.aggregate(
        "sketches.filled", F.lit(0).cast("long"), lambda acc, n_blocks: acc + n_blocks
    )
    profiles, metrics = materialize_with_metrics(profiles, blocks=F.sum(filled_blocks))

    non_empty = profiles.filter("n_shingles > 0")
    representatives = materialize(
        non_empty.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    with_representative = materialize(
        lookup_join(non_empty, representatives, ["fingerprint"], "inner")
    )
    duplicate_links = with_representative.filter("doc_id != first").select(
        F.col("first").alias("a"), F.col("doc_id").alias("b")
    )
    sketches = with_representative.filter("doc_id = first").select(
        *DOC_KEY, "n_shingles", F.inline("sketches")
    )

    exclusive_counts = _count_exclusive_keys(
        select_keyed_text(docs),
        partial(_block_keys, similarity=similarity),
        metrics["blocks"] or 0,
    )
    candidates = sketches.join(exclusive_counts, "sketch", "left").filter(
        F.coalesce("own", F.lit(0)) <= F.col("tolerance")
    )
    candidates = materialize(
        fetch_documents(
            docs, materialize(candidates.drop("own").dropDuplicates(["sketch"]))
        ).distinct()
    )

    roots = _verify_components(
        _build_candidate_neighbourhoods(candidates, similarity),
        candidates,
        duplicate_links,
        similarity,
        chunk_shingles,
    )
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    components = lookup_join(roots, component_ids, ["root"]).select(
        F.col("node").alias("doc_id"), "component_id"
    )
    return profiles.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per near-duplicate group, plus all rows with a null id.

    The row with the smallest id is kept. Ties are broken by the smallest text, then by the other columns as JSON.
    """
    row_counts = (
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = materialize(row_counts.filter("doc_id != component_id OR count > 1"))
    candidates, unaffected = split_by_ids(docs, duplicates)
    duplicate_id_col = unique_column_name(docs, "copy_id")
    duplicate_ids = duplicates.filter("doc_id != component_id").select(
        F.col("doc_id").alias(duplicate_id_col)
    )
    representatives = candidates.join(
        duplicate_ids, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )
    packed = representatives.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = packed.groupBy("doc_id").agg(
        F.min_by("row", F.struct(text_or_empty(), F.to_json("row"))).alias("row")
    )
    return deduplicated.select("row.*").union(unaffected)


class _SketchedBlock:
    """All sketches for a block's shingle sets. Each sketch id is derived from the set's fingerprint and the band."""

    def __init__(self, block: pa.RecordBatch, similarity: Similarity):
        sets = shingle_sets(block["text"], similarity.shingle_words)
        self.sizes = np.array([len(shingles) for shingles in sets])
        self.fingerprints = [xxh3_128_digest(shingles) for shingles in sets]
        self.rows, self.bands = similarity.bands(self.sizes)
        self.ids = (
            np.frombuffer(b"".join(self.fingerprints), "<i8")[::2][self.rows]
            + self.bands
        )
        self.sketches = Sketches(
            [sets[row] for row in self.rows], self.bands, similarity
        )


def _build_profiles(block: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    sketched = _SketchedBlock(block, similarity)
    sketches = pa.record_batch(
        {
            "sketch": sketched.ids,
            "band": sketched.bands,
            "tolerance": similarity.tolerance(
                sketched.sizes[sketched.rows], sketched.bands
            ),
            "filled": np.bincount(sketched.sketches.row, minlength=len(sketched.ids)),
        }
    )
    offsets = np.searchsorted(sketched.rows, np.arange(len(block) + 1))
    return pa.record_batch(
        {
            **{name: block[name] for name in DOC_KEY},
            "n_shingles": sketched.sizes,
            "fingerprint": sketched.fingerprints,
            "sketches": pa.ListArray.from_arrays(offsets, sketches.to_struct_array()),
        }
    )


def _block_keys(block: pa.RecordBatch, similarity: Similarity) -> _OwnedKeys:
    sketched = _SketchedBlock(block, similarity)
    return sketched.sketches.keys(), sketched.ids[sketched.sketches.row]


def _shingle_keys(block: pa.RecordBatch, similarity: Similarity) -> _OwnedKeys:
    """Return shingle keys and their sketch ids.

    Keys include the band; otherwise a set's sketches for different bands would share all their keys.
    """
    sets = shingle_sets(block["text"], similarity.shingle_words)
    row_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    bands = block["band"].to_numpy().astype(np.uint64)
    return (
        mix_hashes(np.concatenate(sets) + bands[row_indices]),
        block["sketch"].to_numpy()[row_indices],
    )


def _count_exclusive_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], _OwnedKeys],
    key_count: int,
) -> DataFrame:
    """Return ``own`` for each ``sketch``: a lower bound on the number of its keys that no other sketch has.

    With a key for every one to three words, one row per key would be too expensive. Keys are shuffled
    as packed arrays instead, bucketed first by key and then, if exclusive, by sketch. They are
    deduplicated per text block and truncated to 32 bits within their bucket. Hash collisions only make
    keys appear shared, which adds some work but never loses a match.
    """
    n_buckets = key_count // _KEYS_PER_BUCKET + 1

    def bucket_by_key(block: pa.RecordBatch) -> pa.RecordBatch:
        keys, owners = _resolve_key_owners(*extract_keys(block))
        return _pack_by_bucket(
            (keys >> 32) % n_buckets, keys=keys.astype(np.uint32), owners=owners
        )

    def count_by_owner(bucket: pa.Table) -> pa.Table:
        _, owners = _resolve_key_owners(
            _unpack_column(bucket["keys"], np.uint32),
            _unpack_column(bucket["owners"], np.int64),
        )
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table(
            _pack_by_bucket(
                owners % n_buckets, owners=owners, counts=counts.astype(np.uint32)
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        owners, owner_indices = np.unique(
            _unpack_column(bucket["owners"], np.int64), return_inverse=True
        )
        exclusive_counts = np.bincount(
            owner_indices, _unpack_column(bucket["counts"], np.uint32)
        )
        return pa.table({"sketch": owners, "own": exclusive_counts.astype(np.int64)})

    keys = map_blocks(texts, bucket_by_key, "bucket long, keys binary, owners binary")
    partial_counts = keys.groupBy("bucket").applyInArrow(
        count_by_owner, "bucket long, owners binary, counts binary"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "sketch long, own long"
    )


def _pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values packed into a binary field."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts = run_starts(bucket[order])
    values = {
        name: binary_slices(column[order], np.append(starts, len(order)))
        for name, column in columns.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]].astype(np.int64), **values})


def _unpack_column(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return to_bytes_and_offsets(column.combine_chunks())[0].view(kind)


def _resolve_key_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct keys in first-seen order, each with its sketch id, or ``_MULTIPLE_OWNERS`` if shared."""
    encoded = pa.array(keys).dictionary_encode()
    key_indices = encoded.indices.to_numpy()
    owner_by_key = np.empty(len(encoded.dictionary), np.int64)
    owner_by_key[key_indices] = owners
    owner_by_key[key_indices[owner_by_key[key_indices] != owners]] = _MULTIPLE_OWNERS
    return encoded.dictionary.to_numpy(), owner_by_key


def _build_candidate_neighbourhoods(
    candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(hub, sketch, doc_id, n_shingles, weight)`` rows in which any two matching sketches share a ``hub``.

    A block's hub is the smallest id among the sketches that contain it. The many blocks shared by
    near-duplicates therefore produce a single neighbourhood instead of one per block.
    """

    def extract_block_keys(block: pa.RecordBatch) -> pa.RecordBatch:
        sketches = Sketches(
            shingle_sets(block["text"], similarity.shingle_words),
            block["band"].to_numpy(),
            similarity,
        )
        return pa.record_batch(
            {
                "key": sketches.keys().view(np.int64),
                "sketch": block["sketch"].take(sketches.row),
            }
        )

    blocks = map_blocks(candidates, extract_block_keys, "key long, sketch long")
    key_stats = blocks.groupBy("key").agg(
        F.count("*").alias("frequency"), F.min("sketch").alias("hub")
    )
    shared_blocks = lookup_join(
        blocks, key_stats.filter("frequency > 1"), ["key"], "inner"
    )
    shared_counts = shared_blocks.groupBy("sketch", "frequency", "hub").count()

    sketches = candidates.withColumn(
        "weight", F.greatest("n_shingles", F.lit(_MIN_SHINGLES))
    ).drop("text")
    frequency_window = Window.partitionBy("sketch").orderBy(
        F.desc("frequency"), F.desc("hub")
    )
    ranked = shared_counts.withColumn(
        "from_end", F.sum("count").over(frequency_window)
    ).join(sketches, "sketch")
    prefix_blocks = ranked.filter(
        F.col("filled") - F.col("from_end") <= F.col("tolerance")
    )
    # Empty blocks sort last. Sketches sparse enough to have them in their prefix are grouped by band.
    sparse_sketches = sketches.filter("filled <= tolerance").withColumn(
        "hub", F.col("band")
    )
    member_cols = ["hub", "sketch", "doc_id", "n_shingles", "weight"]
    return materialize(
        prefix_blocks.select(*member_cols)
        .distinct()
        .union(sparse_sketches.select(*member_cols))
    )


def _verify_components(
    members: DataFrame,
    candidates: DataFrame,
    copies: DataFrame,
    similarity: Similarity,
    chunk_shingles: int,
) -> DataFrame:
    """Find component roots by verifying matches within each chunk, then across chunks of unresolved neighbourhoods."""
    n_chunks = F.ceil(F.sum("weight") / chunk_shingles).alias("chunks")
    sizes = (
        members.groupBy("hub")
        .agg(n_chunks, F.count("*").alias("size"))
        .filter("size > 1")
    )
    members, metrics = materialize_with_metrics(
        lookup_join(members, sizes, ["hub"], "inner"), most=F.max("chunks")
    )

    is_replicated = F.pmod(F.hash("sketch"), F.col("size")) < _SHARED_MEMBERS
    tiles = F.when(is_replicated, _index_range(F.col("chunks"))).otherwise(
        F.array(_assign_chunk(F.col("chunks")))
    )
    tiled = members.withColumn("tile", F.explode(tiles)).withColumn(
        "root", F.col("doc_id")
    )
    roots = find_component_roots(copies.union(_links(tiled, candidates, similarity)))
    if (metrics["most"] or 1) == 1:
        return roots

    with_roots = members.filter("chunks > 1").join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    unresolved, n_unresolved = _find_unresolved_members(
        with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    )
    if n_unresolved:
        unresolved, n_unresolved = _find_unresolved_members(
            _filter_by_overlap_bound(unresolved, candidates, similarity)
        )
    if not n_unresolved:
        return roots
    unresolved_candidates = candidates.join(unresolved, "sketch", "left_semi")
    tiled = _filter_linkable_members(
        _cross_tiles(unresolved, chunk_shingles), unresolved_candidates, similarity
    )
    return find_component_roots(
        roots.toDF("a", "b").union(_links(materialize(tiled), candidates, similarity))
    )


def _find_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of neighbourhoods with more than one ``root``, and their row count."""
    multi_root_hubs = (
        members.groupBy("hub")
        .agg((F.min("root") < F.max("root")).alias("is_divided"))
        .filter("is_divided")
    )
    unresolved, metrics = materialize_with_metrics(
        lookup_join(members, multi_root_hubs, ["hub"], "left_semi"),
        members=F.count("*"),
    )
    return unresolved, metrics["members"]


def _filter_by_overlap_bound(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune members that have too many exclusive shingles to match within their neighbourhood.

    The bound assumes a best-case match that contains all of the member's non-exclusive shingles and has
    the smallest set size in the neighbourhood.
    """
    sizes = members.select("sketch", "n_shingles").distinct()
    texts = candidates.join(sizes, "sketch", "left_semi")
    total_shingles = sizes.agg(F.sum("n_shingles")).first()[0]
    exclusive_counts = _count_exclusive_keys(
        texts, partial(_shingle_keys, similarity=similarity), total_shingles
    )
    min_sizes = members.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))

    max_overlap = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    total_size = F.col("n_shingles") + F.col("smallest")
    joined = lookup_join(members, min_sizes, ["hub"]).join(
        exclusive_counts, "sketch", "left"
    )
    return materialize(
        joined.filter(
            similarity.allows(total_size - 2 * max_overlap, total_size)
        ).select(*members.columns)
    )


def _cross_tiles(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Assign tiles that cover all pairs in each neighbourhood. Pairs within its largest component need no coverage."""
    components = members.groupBy("hub", "root").agg(F.sum("weight").alias("weight"))
    layout = components.groupBy("hub").agg(
        F.max(F.struct("weight", "root")).root.alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / chunk_shingles).alias("outer"),
        F.ceil(F.max("weight") / chunk_shingles).alias("inner"),
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    outside_largest = F.col("root") != F.col("largest")
    chunk_id = F.when(outside_largest, _assign_chunk(n_outer)).otherwise(
        n_outer + _assign_chunk(n_inner)
    )
    with_layout = lookup_join(members, layout.filter(n_outer > 0), ["hub"], "inner")
    paired = with_layout.withColumn(
        "other",
        F.explode(
            _index_range(F.when(outside_largest, n_outer + n_inner).otherwise(n_outer))
        ),
    )
    return paired.withColumn(
        "tile",
        F.least(chunk_id, "other") * (n_outer + n_inner)
        + F.greatest(chunk_id, "other"),
    )


def _filter_linkable_members(
    tiled: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the ``(hub, tile, sketch, root)`` rows that may match a member of their tile with a different root."""
    member_cols = ["hub", "tile", "sketch", "root"]

    def build_folded_sketches(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(block["text"], similarity.shingle_words)
        bands = block["band"].to_numpy()
        bits = [
            fold_sketch(Sketches([shingles], bands[[row]], similarity).bits()[0])
            for row, shingles in enumerate(sets)
        ]
        return block.select(["sketch", "band", "n_shingles"]).append_column(
            "bits", pa.array(bits, pa.binary())
        )

    def filter_tile(tile: pa.Table) -> pa.Table:
        sketches = _unpack_column(tile["bits"], np.uint64).reshape(len(tile), -1)
        is_linkable = may_link(
            sketches, tile["n_shingles"].to_numpy(), tile["root"].to_numpy(), similarity
        )
        return tile.select(member_cols).filter(is_linkable)

    sketches = materialize(
        map_blocks(
            candidates,
            build_folded_sketches,
            "sketch long, band long, n_shingles long, bits binary",
        )
    )
    tiles = lookup_join(tiled.select(*member_cols), sketches, ["sketch"], "inner")
    tiles = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "hub", "tile")
    return tiles.groupBy("hub", "tile", "band").applyInArrow(
        filter_tile, tiles.select(*member_cols).schema
    )


def _assign_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("sketch"), n_chunks)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _links(
    tiled: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified links ``(a, b)`` between documents with the same ``(hub, tile)`` but a different ``root``."""

    def iter_members(batches: Batches) -> Iterator[tuple]:
        for block in iter_text_blocks(batches):
            columns = (
                block[name].to_numpy().tolist()
                for name in ("hub", "tile", "band", "doc_id", "root")
            )
            yield from zip(
                *columns, shingle_sets(block["text"], similarity.shingle_words)
            )

    def verify_tiles(batches: Batches) -> Batches:
        links = []
        for (_, _, band), members in groupby(
            iter_members(batches), key=itemgetter(0, 1, 2)
        ):
            *_, ids, roots, sets = zip(*members)
            links += [
                (ids[a], ids[b])
                for a, b in spanning_links(sets, np.array(roots), band, similarity)
            ]
            if len(links) >= 2**16:
                yield _link_batch(links)
                links = []
        yield _link_batch(links)

    texts = lookup_join(
        tiled.select("hub", "tile", "sketch", "root"), candidates, ["sketch"], "inner"
    )
    tiles = texts.select("hub", "tile", "band", "doc_id", "root", "text")
    tiles = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "hub", "tile")
    return map_batches(
        tiles.sortWithinPartitions("hub", "tile", "band", "doc_id"),
        verify_tiles,
        "a long, b long",
    )


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )
