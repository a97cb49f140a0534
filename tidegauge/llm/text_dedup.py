"""Near-duplicate text detection using SuperMinHash LSH, exact verification and union-find.

Documents that share an LSH band are candidates, but a bucket is never expanded into all of its pairs:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each bucket member is compared with the bucket leader, which resolves a group of duplicates in linear time.
3. If a bucket still has multiple components, members outside the largest one are compared with the whole
   bucket, in bounded-size tiles that emit only a spanning forest.
4. A bucket with many unrelated documents (e.g. from shared boilerplate) is not tiled. It is replaced by
   prefix filter buckets, which lose no edges because similar sets must share one of their rarest shingles.
   The new buckets then go through steps 2 and 3.

Every edge is verified against the full shingle sets.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    length,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tidegauge.llm.batches import map_texts, to_lists
from tidegauge.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    group_links,
    spanning_forest,
    with_component,
)
from tidegauge.llm.superminhash import (
    band_keys,
    shingle_hashes,
    shingles,
    compute_signatures,
)
from tidegauge.llm.tiles import assign_tiles
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import prepare_skewed_join

_SKETCH_SCHEMA = "struct<n_shingles long, fingerprint binary, buckets array<long>>"
_BYTES_PER_MEMBER = 2048  # per-row overhead added to the text size, so blocks of tiny texts are bounded too
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class TextSimilarity:
    """Similarity settings. Documents match if their shingle sets' Jaccard similarity is at least ``percent``.

    The default bands miss a pair at exactly 80% about once in 200,000 times. The remaining fields only affect
    how the work is partitioned: a tile holds two blocks of about ``block_bytes``, and a bucket falls back to
    prefix filtering if more than ``crowded_blocks`` blocks lie outside its largest component.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    slots_per_band: int = 6
    block_bytes: int = 2**20
    crowded_blocks: int = 4
    links_per_task: int = EDGES_PER_TASK


def group_near_duplicates(
    documents: DataFrame,
    similarity: TextSimilarity = TextSimilarity(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per input row with its integer id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it is the row's id.
    Null, empty and blank texts match nothing. A row with a null id also matches nothing; it is kept and has a
    null component. Rows with the same id get the same ``component_id`` and ``kept``. Other columns are ignored.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("id"), col("text").cast("binary")
    )
    result_scratch = ScratchFolder(documents.sparkSession)
    sketch = map_texts(
        partial(_compute_minhash_sketches, similarity), "text", _SKETCH_SCHEMA
    ).alias("sketch")
    weight = (length("text").cast("long") + _BYTES_PER_MEMBER).alias("weight")
    sketches = result_scratch.save(
        texts.select("id", weight, sketch).select("id", "weight", "sketch.*")
    )

    with ScratchFolder(documents.sparkSession) as scratch:
        edges = _find_duplicate_edges(
            sketches.filter("id IS NOT NULL AND n_shingles > 0"),
            texts,
            similarity,
            scratch,
        )
        components = result_scratch.save(
            group_links(edges, scratch, similarity.links_per_task)
        )
    return with_component(
        sketches.select("id", "n_shingles"), components
    ).withColumnRenamed("id", id_column)


def _find_duplicate_edges(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: TextSimilarity,
    scratch: ScratchFolder,
) -> DataFrame:
    min_id_row = F.min(struct("id", "weight", "buckets")).alias("first")
    representatives = scratch.save(
        sketches.groupBy("fingerprint").agg(min_id_row).select("fingerprint", "first.*")
    )
    exact_matches = sketches.join(
        representatives.select("fingerprint", col("id").alias("other")), "fingerprint"
    )

    postings = representatives.select(
        explode("buckets").alias("bucket"), "id", "weight"
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    members = scratch.save(
        postings.join(
            prepare_skewed_join(buckets.filter("leader < last").drop("last")), "bucket"
        )
    )
    # Deduplicating on a struct forces a new shuffle, which leaves the join free to split a skewed id.
    candidate_texts = texts.join(
        prepare_skewed_join(members.select("id").distinct()), "id", "left_semi"
    )
    texts = scratch.save(
        candidate_texts.select(struct("id", "text").alias("row"))
        .distinct()
        .select("row.*")
    )

    def cluster_by_leader(
        members: DataFrame, known_edges: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        non_leaders = members.filter("id <> leader")
        edges = _match_bucket_leaders(non_leaders, texts, similarity).union(known_edges)
        components = scratch.save(
            group_links(edges, scratch, similarity.links_per_task)
        )
        return components, _get_unresolved_members(non_leaders, components)

    components, unresolved = cluster_by_leader(
        members, literal_rows(scratch.spark, EDGE_SCHEMA)
    )
    is_oversized = col("outside") > similarity.crowded_blocks * similarity.block_bytes
    unresolved, has_oversized = scratch.save_and_measure(
        unresolved, bool_or(is_oversized)
    )
    if has_oversized:
        oversized_members = texts.join(
            unresolved.filter(is_oversized).select("id", "weight").distinct(), "id"
        )
        components, still_unresolved = cluster_by_leader(
            _build_prefix_filter_buckets(oversized_members, similarity, scratch),
            components,
        )
        unresolved = unresolved.filter(~is_oversized).union(still_unresolved)
    return (
        _find_edges_in_tiles(unresolved, texts, similarity)
        .distinct()
        .union(components)
        .union(exact_matches.select("id", "other"))
    )


def _match_bucket_leaders(
    non_leaders: DataFrame, texts: DataFrame, similarity: TextSimilarity
) -> DataFrame:
    pairs = non_leaders.select("id", col("leader").alias("other")).distinct()
    with_texts = pairs.join(texts, "id").join(
        texts.toDF("other", "other_text"), "other"
    )
    return with_texts.mapInArrow(partial(_verify_pairs, similarity), EDGE_SCHEMA)


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the bytes ``inside`` and ``outside`` the largest component."""
    assigned = with_component(members.select("bucket", "id", "weight"), components)
    component_weights = assigned.groupBy("bucket", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component_id")).alias("core"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
    )
    return assigned.join(
        prepare_skewed_join(buckets.filter("outside > 0")), "bucket"
    ).select(
        "bucket",
        "id",
        "weight",
        "outside",
        col("core.weight").alias("inside"),
        (col("component_id") == col("core.component_id")).alias("in_core"),
    )


def _build_prefix_filter_buckets(
    documents: DataFrame, similarity: TextSimilarity, scratch: ScratchFolder
) -> DataFrame:
    """Build one bucket per shingle, holding the sets for which it could be the rarest one shared with a similar set.

    The overlap is then limited to that shingle and the more frequent ones, which ``max_overlap`` counts per set.
    The smallest set is the bucket leader because it requires the least overlap with the others.
    """
    hashes = map_texts(
        partial(_hash_shingles, similarity), "text", "array<long>"
    ).alias("hashes")
    shingle_sets = scratch.save(
        documents.select(
            "id", "weight", monotonically_increasing_id().alias("set"), hashes
        )
    )
    postings = shingle_sets.selectExpr(
        "set",
        "id",
        "weight",
        "bigint(size(hashes)) AS size",
        "explode(hashes) AS bucket",
    )
    doc_freqs = postings.groupBy("bucket").count().filter("count > 1")
    by_freq_desc = sort_array(collect_list(struct("count", "bucket")), asc=False)[
        "bucket"
    ].alias("shared")
    ordered = (
        postings.join(prepare_skewed_join(doc_freqs), "bucket")
        .groupBy(postings.columns[:-1])
        .agg(by_freq_desc)
    )

    percent = similarity.percent
    max_overlap = col("place").cast("long") + 1
    ranked = ordered.select(
        "id", "weight", "size", posexplode("shared").alias("place", "bucket")
    )
    prefixes = scratch.save(ranked.filter(100 * max_overlap >= percent * col("size")))
    leaders = prefixes.groupBy("bucket").agg(
        F.min(struct("size", "id")).alias("smallest")
    )
    can_reach_threshold = (100 + percent) * max_overlap >= percent * (
        col("size") + col("smallest.size")
    )
    members = prefixes.join(prepare_skewed_join(leaders), "bucket").filter(
        can_reach_threshold
    )
    return scratch.save(
        members.select("bucket", "id", "weight", col("smallest.id").alias("leader"))
    )


def _find_edges_in_tiles(
    unresolved: DataFrame, texts: DataFrame, similarity: TextSimilarity
) -> DataFrame:
    n_outer_blocks, n_core_blocks = (
        ceil(col(name) / similarity.block_bytes) for name in ("outside", "inside")
    )
    tiled = assign_tiles(
        unresolved.join(texts, "id"),
        xxhash64("id"),
        col("in_core"),
        n_outer_blocks,
        n_core_blocks,
    )
    tiles = tiled.groupBy("bucket", "tile").agg(
        collect_list(struct("id", "text")).alias("members")
    )
    return tiles.select("members").mapInArrow(
        partial(_verify_tiles, similarity), EDGE_SCHEMA
    )


def _compute_minhash_sketches(
    similarity: TextSimilarity, texts: list[bytes]
) -> pa.StructArray:
    shingle_sets = [shingle_hashes(text, similarity.shingle_words) for text in texts]
    keys = band_keys(
        compute_signatures(shingle_sets, similarity.bands * similarity.slots_per_band),
        similarity.bands,
    )
    sizes = pa.array(map(len, shingle_sets), pa.int64())
    fingerprints = pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
    return pa.StructArray.from_arrays(
        [sizes, fingerprints, to_lists(keys)], ["n_shingles", "fingerprint", "buckets"]
    )


def _hash_shingles(similarity: TextSimilarity, texts: list[bytes]) -> pa.Array:
    shingle_sets = [
        shingle_hashes(text, similarity.shingle_words).view(np.int64) for text in texts
    ]
    return pa.array(shingle_sets, pa.list_(pa.int64()))


def _verify_pairs(
    similarity: TextSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_similar(*texts: pa.Scalar) -> bool:
        left, right = (
            shingles(text.as_py() or b"", similarity.shingle_words) for text in texts
        )
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        )

    for batch in batches:
        mask = pa.array(map(is_similar, batch["text"], batch["other_text"]), pa.bool_())
        yield batch.select(["id", "other"]).filter(mask)


def _verify_tiles(
    similarity: TextSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in chain.from_iterable(batch["members"] for batch in batches):
        ids, texts = tile.values.flatten()
        id_order = np.argsort(ids)
        shingle_sets = [
            shingles(texts[i].as_py() or b"", similarity.shingle_words)
            for i in id_order
        ]
        src, dst = find_similar_pairs(shingle_sets, similarity.percent)
        if len(src):
            yield spanning_forest(ids.to_numpy()[id_order], src, dst)


def find_similar_pairs(
    shingle_sets: list[set[bytes]], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of similar sets in a tile, computing overlaps from incidence matrix products."""
    shared = {
        shingle
        for shingle, doc_freq in Counter(chain.from_iterable(shingle_sets)).items()
        if doc_freq > 1
    }
    overlaps = [shingle_set & shared for shingle_set in shingle_sets]
    candidates = np.flatnonzero(
        [
            100 * len(overlap) >= percent * len(shingle_set) > 0
            for shingle_set, overlap in zip(shingle_sets, overlaps)
        ]
    )
    if len(candidates) < 2:
        return candidates[:0], candidates[:0]

    column_index = {shingle: column for column, shingle in enumerate(shared)}
    rows = np.repeat(np.arange(len(candidates)), [len(overlaps[i]) for i in candidates])
    columns = np.array(
        [column_index[shingle] for i in candidates for shingle in overlaps[i]]
    )
    overlap_counts = np.zeros((len(candidates), len(candidates)), np.int64)
    for start in range(0, len(shared), _SHINGLE_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _SHINGLE_BATCH_SIZE)
        incidence = np.zeros(
            (len(candidates), min(_SHINGLE_BATCH_SIZE, len(shared) - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlap_counts += (incidence @ incidence.T).astype(np.int64)
    sizes = np.array([len(shingle_sets[i]) for i in candidates])
    src, dst = np.nonzero(
        np.triu(
            100 * overlap_counts >= percent * (sizes[:, None] + sizes - overlap_counts),
            1,
        )
    )
    return candidates[src], candidates[dst]
