"""Cluster near-duplicate documents with a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets collapse into one node. Nodes that share an index key form a
bucket, and every pair of signatures within the radius collides in at least one bucket. Clustering
only needs connectivity, not every pair, so the join runs in two passes:

1. Each node is compared with an anchor from each of its buckets, which connects most of a cluster
   in linear time.
2. In buckets that still span several clusters, the nodes outside the largest one are compared with
   all other nodes, in tiles of bounded size. No connection is missed.

Pairs within the radius are verified against their full shingle sets before they become edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.llm.components import EDGE_SCHEMA, connected_components, spanning_stars
from beatlens.llm.frames import has_unique_ids, add_document_keys, unwrap_columns
from beatlens.llm.minhash import CHUNKS_PER_WORD, SignatureScheme, shingle_sets
from beatlens.llm.occurrences import (
    ANCHORED_OCCURRENCE_LAYOUT,
    find_repeats,
    pack_occurrences,
)
from beatlens.llm.parcels import PARCEL_SCHEMA, Records, ShuffleRoute, bucket_count
from beatlens.llm.words import lengths_to_offsets, text_chunks
from beatlens.operators.joins import salted_join, union_tables
from beatlens.runtime import Checkpoint, materialize, repartition_if_small

DOCUMENT_KEYS = ["doc", "variant"]
BUCKET_KEYS = ["key", "probe"]
SIGNATURE_SCHEMA = "doc long, variant long, doc_id long, n_shingles long, digest binary, signature array<long>"
INDEX_ENTRY_SCHEMA = "key long, probe int, node long, anchor long"
CANDIDATE_SCHEMA = "batch long, node long, label long, partners array<long>"
# Target weight per tile side. A node's weight is 1, plus 1 per thousand shingles.
TILE_WEIGHT = 1024
SHINGLES_PER_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    The default ``scheme`` misses at most 1 in 5,000 pairs at the threshold, and far fewer above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    scheme: SignatureScheme | None = None

    @property
    def signatures(self) -> SignatureScheme:
        return self.scheme or SignatureScheme.for_similarity(self.min_percent / 100)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Shingles are word n-grams over the whole ``text``, with A-Z lowercased. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``.

    Text that is null or has no words yields an empty set and matches nothing. Null ids sort last.
    Rows with the same id and text count as one document and get the same result; different texts
    with the same id are ordered by hash. Other columns are ignored.
    """
    return _build_duplicate_groups(
        add_document_keys(docs, has_unique_ids(docs)), similarity
    ).drop(*DOCUMENT_KEYS)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row per ``near_duplicate_groups`` cluster."""
    unique_ids = has_unique_ids(docs)
    documents = add_document_keys(docs, unique_ids)
    duplicates = (
        _build_duplicate_groups(documents, similarity)
        .filter("NOT kept")
        .select(*DOCUMENT_KEYS)
        .distinct()
    )
    # dropDuplicates sorts and shuffles every text, so skip it when the ids are unique.
    distinct_docs = documents if unique_ids else documents.dropDuplicates(DOCUMENT_KEYS)
    return unwrap_columns(distinct_docs.join(duplicates, DOCUMENT_KEYS, "left_anti"))


def _build_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = documents.selectExpr(
        *DOCUMENT_KEYS, "bigint(row_doc_id) AS doc_id", "row_text AS text"
    )
    signatures = Checkpoint(
        repartition_if_small(texts).mapInArrow(
            partial(_compute_signatures, similarity), SIGNATURE_SCHEMA
        )
    ).rows
    nodes = Checkpoint(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(*DOCUMENT_KEYS, "doc_id")).alias("first"),
            F.first("signature").alias("signature"),
            F.first(1 + F.col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        count=F.count("*"),
    )
    labels = _cluster_nodes(nodes.rows, nodes.measured["count"], texts, similarity)
    labelled = materialize(
        _with_labels(nodes.rows.select("node", "digest", "first"), labels)
    )
    canonical_docs = labelled.groupBy("label").agg(F.min("first").alias("keeper"))
    canonical_by_digest = salted_join(
        labelled.drop("first"), canonical_docs, ["label"]
    ).select("digest", "keeper")
    current_doc = F.struct(*DOCUMENT_KEYS, "doc_id")
    canonical_doc = F.coalesce("keeper", current_doc)
    return salted_join(
        signatures.drop("signature"), canonical_by_digest, ["digest"], "left"
    ).select(
        *DOCUMENT_KEYS,
        "doc_id",
        "n_shingles",
        canonical_doc.doc_id.alias("component_id"),
        (canonical_doc == current_doc).alias("kept"),
    )


def _cluster_nodes(
    nodes: DataFrame, count: int, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute connected components over the verified near-duplicate edges."""
    scheme = similarity.signatures
    entries = Checkpoint(_shared_index_entries(nodes, count, scheme))
    candidate_nodes = Checkpoint(
        nodes.join(entries.rows.select("node").distinct(), "node").drop("digest")
    )
    candidate_keys = candidate_nodes.rows.select("node", "first.doc", "first.variant")
    # Join the corpus only once, fetching the text of every node that shares an index key.
    candidate_texts = Checkpoint(
        salted_join(texts, candidate_keys, DOCUMENT_KEYS)
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        batches = candidates.join(candidate_texts.rows, "node").groupBy("batch")
        return batches.applyInArrow(
            lambda batch: _verify_candidates(similarity, batch), EDGE_SCHEMA
        )

    signatures = candidate_nodes.rows.select("node", "signature", "weight")
    initial_labels = connected_components(
        verify_pairs(_anchor_trials(entries.rows, signatures, scheme))
    )
    remaining_pairs = _remaining_candidate_pairs(
        entries.rows, _with_labels(signatures, initial_labels), scheme
    )
    labels = connected_components(
        union_tables(initial_labels, verify_pairs(remaining_pairs))
    )
    for checkpoint in (entries, candidate_nodes, candidate_texts):
        checkpoint.discard()
    return labels


def _shared_index_entries(
    nodes: DataFrame, count: int, scheme: SignatureScheme
) -> DataFrame:
    """Return the index entries of buckets with multiple nodes, each with an anchor in its bucket."""
    spark = nodes.sparkSession
    num_buckets = bucket_count(spark, count * scheme.chunks * len(scheme.blanks))
    route = ShuffleRoute(spark, ANCHORED_OCCURRENCE_LAYOUT, num_buckets)

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4 * TILE_WEIGHT):
                chunk = batch.slice(start, 4 * TILE_WEIGHT)
                keys = scheme.keys(_to_matrix(chunk["signature"]))
                node_ids = np.repeat(chunk["node"].to_numpy(), keys.shape[1])
                probes = np.tile(np.arange(keys.shape[1], dtype=np.int32), len(keys))
                entries = {"key": keys.ravel(), "position": probes, "doc": node_ids}
                entries["anchor"] = node_ids.copy()
                yield from pack_occurrences(route, entries).to_batches()

    def find_collisions(entries: Records) -> pa.Table:
        entries = find_repeats(entries)
        columns = [
            entries["key"].view(np.int64),
            *map(entries.get, ("position", "doc", "anchor")),
        ]
        return pa.table(columns, [*BUCKET_KEYS, "node", "anchor"])

    packed_entries = nodes.select("node", "signature").mapInArrow(
        build_index_entries, PARCEL_SCHEMA
    )
    return route.process(packed_entries, find_collisions, INDEX_ENTRY_SCHEMA)


def _anchor_trials(
    entries: DataFrame, signatures: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Batch each node with its anchors that are within the radius (at most one per probe)."""
    pairs = materialize(
        entries.filter("node != anchor").select("node", "anchor").distinct()
    )
    anchors = signatures.toDF("anchor", "anchor_signature", "anchor_weight")
    distance = _hamming_distance(F.col("signature"), F.col("anchor_signature"), scheme)
    close_pairs = Checkpoint(
        salted_join(pairs, anchors, ["anchor"])
        .join(signatures, "node")
        .filter(distance <= scheme.radius)
        .selectExpr("node", "anchor", "weight + anchor_weight AS weight"),
        weight=F.sum("weight"),
    )
    num_batches = math.ceil((close_pairs.measured["weight"] or 1) / (2 * TILE_WEIGHT))
    batched_pairs = close_pairs.rows.withColumn(
        "batch", F.pmod(F.xxhash64("node"), num_batches)
    )
    return (
        union_tables(batched_pairs, batched_pairs.selectExpr("batch", "anchor AS node"))
        .groupBy("batch", "node")
        .agg(F.collect_list("anchor").alias("partners"))
        .withColumn("label", F.col("node"))
    )


def _remaining_candidate_pairs(
    entries: DataFrame, nodes: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return all pairs within the radius whose labels differ, as batched adjacency lists."""
    nodes = materialize(nodes)
    members = materialize(entries.drop("anchor").join(nodes.drop("signature"), "node"))
    multi_label_buckets = Checkpoint(
        members.groupBy(*BUCKET_KEYS, "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*BUCKET_KEYS)
        .agg(
            F.max(F.struct("weight", "label")).alias("largest"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("labels"),
        )
        .filter("labels > 1")
        .selectExpr(
            *BUCKET_KEYS,
            "largest.label AS main_label",
            "weight AS bucket_weight",
            f"ceil((weight - largest.weight) / {TILE_WEIGHT}) AS rows",
            f"ceil(weight / {TILE_WEIGHT}) AS columns",
        ),
        weight=F.sum(F.col("rows") * F.col("bucket_weight")),
    )
    # Hash each node to a column of its bucket's tile grid; if outside the main label, also to a row.
    row, column = (
        F.pmod(F.xxhash64("node"), F.col(axis)) for axis in ("rows", "columns")
    )
    is_minority = F.col("label") != F.col("main_label")
    column_cells = F.sequence(
        column, F.col("rows") * F.col("columns") - 1, F.col("columns")
    )
    row_cells = F.sequence(row * F.col("columns"), (row + 1) * F.col("columns") - 1)
    cells = F.when(is_minority, F.array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    num_batches = math.ceil(
        (multi_label_buckets.measured["weight"] or 1) / (2 * TILE_WEIGHT)
    )
    tiles = (
        salted_join(members, multi_label_buckets.rows, BUCKET_KEYS)
        .withColumn("cell", F.explode(cells))
        .select(
            F.xxhash64(*BUCKET_KEYS, "cell").alias("tile"),
            "probe",
            "node",
            is_minority.alias("outsider"),
            (is_minority & (F.expr("cell DIV columns") == row)).alias("in_row"),
            (F.col("cell") % F.col("columns") == column).alias("in_column"),
        )
        .withColumn("batch", F.pmod("tile", num_batches))
    )
    by_batch = tiles.join(nodes, "node").groupBy("batch")
    return by_batch.applyInArrow(
        lambda batch: _compare_tiles(scheme, batch), CANDIDATE_SCHEMA
    )


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _hamming_distance(left: Column, right: Column, scheme: SignatureScheme) -> Column:
    """Count the MinHash values that differ between two signatures."""
    num_words = scheme.chunks // CHUNKS_PER_WORD
    diff_bits = [left[i].bitwiseXOR(right[i]) for i in range(scheme.bits * num_words)]
    return sum(
        F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), diff_bits[word::num_words]))
        for word in range(num_words)
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scheme = similarity.signatures
    for chunk in text_chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        signatures = scheme.sign(shingles, offsets)
        list_offsets = np.arange(0, signatures.size + 1, signatures.shape[1])
        yield (
            chunk.drop_columns("text")
            .append_column("n_shingles", pa.array(np.diff(offsets)))
            .append_column("digest", pa.array(digests))
            .append_column(
                "signature", pa.ListArray.from_arrays(list_offsets, signatures.ravel())
            )
        )


def _compare_tiles(scheme: SignatureScheme, members: pa.Table) -> pa.Table:
    """Run the Hamming join on a batch of tiles and return one row per node in a candidate pair."""
    members = members.sort_by("tile")
    signatures = _to_matrix(members["signature"].combine_chunks())
    tile, probe, node, label, is_minority, in_row, in_column = (
        members[name].to_numpy()
        for name in (
            "tile",
            "probe",
            "node",
            "label",
            "outsider",
            "in_row",
            "in_column",
        )
    )
    nodes, first_indices, codes = np.unique(
        node, return_index=True, return_inverse=True
    )
    pairs = []
    for start, end in pairwise([*np.unique(tile, return_index=True)[1], len(tile)]):
        left, right = (
            start + np.flatnonzero(mask[start:end]) for mask in (in_row, in_column)
        )
        if len(left) and len(right):
            is_candidate = scheme.close_pairs(
                signatures[left], signatures[right], probe[start]
            )
            is_candidate &= label[left, None] != label[right]
            is_candidate &= ~is_minority[right] | (node[left, None] < node[right])
            rows, columns = np.nonzero(is_candidate)
            pairs.append(codes[left[rows]] * len(nodes) + codes[right[columns]])
    src, dst = np.divmod(np.sort(np.concatenate([np.arange(0), *pairs])), len(nodes))
    offsets = lengths_to_offsets(np.bincount(src, minlength=len(nodes)))
    candidates = members.select(["batch", "node", "label"]).take(first_indices)
    candidates = candidates.append_column(
        "partners", pa.ListArray.from_arrays(offsets, nodes[dst])
    )
    return candidates.take(np.union1d(src, dst))


def _verify_candidates(similarity: SimilarityConfig, candidates: pa.Table) -> pa.Table:
    """Verify pairs by exact Jaccard similarity and return spanning edges for the merged labels."""
    sets = []
    for chunk in text_chunks(candidates.select(["text"]).to_batches()):
        shingles, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
        sets.extend(np.split(shingles, offsets[1:-1]))
    nodes = candidates["node"].to_numpy()
    labels = candidates["label"].to_numpy()
    node_order = np.argsort(nodes)
    adjacency = candidates["partners"].combine_chunks()
    dst_rows = node_order[
        np.searchsorted(nodes, adjacency.flatten().to_numpy(), sorter=node_order)
    ]
    components = labels.copy()
    for src, dst in zip(
        adjacency.value_parent_indices().to_numpy(), dst_rows, strict=True
    ):
        if components[src] != components[dst]:
            merged = np.sort(np.concatenate([sets[src], sets[dst]]), kind="stable")
            intersection = np.count_nonzero(merged[1:] == merged[:-1])
            if 100 * intersection >= similarity.min_percent * (
                len(merged) - intersection
            ):
                components[components == components[dst]] = components[src]
    return spanning_stars(pa.table({"node": labels, "label": components}))
