"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

1. Documents with the same shingle set collapse into one node, so exact duplicates add no further cost.
2. Each node is sketched and hashed into one bucket per band.
3. A node is compared only with the most central node of each of its buckets. This is linear in the size of a duplicate
   cluster, and connects nearly all of it.
4. A bucket whose nodes are still not all connected may contain undiscovered edges. Its nodes go through a prefix
   filter, which has no false negatives and skips pairs that are already connected.

Every edge is verified against the two full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from tablewright.blocks import Columns
from tablewright.graph.components import connected_components
from tablewright.llm.batches import TEXT_SLICE_ROWS, build_list_array, map_chunks
from tablewright.llm.expressions import document_key
from tablewright.llm.sketches import compute_lsh_buckets, build_shingle_sets
from tablewright.operators.joins import skew_safe_lookup_join
from tablewright.runtime import Workspace, store, unique_name
from tablewright.settings import require_between, require_positive


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Such a pair shares no bucket with a probability of about ``(1 - similarity ** band_rows) ** bands``, which is under
    one in ten million by default. Lower thresholds need more bands or fewer rows per band.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        require_positive(self, "shingle_words", "bands", "band_rows")
        require_between(self, percent=(1, 100))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its cluster) and ``kept``.

        ``kept`` is true when the two ids are equal. Texts that are null or have no words never match. Duplicate input
        rows each produce an output row. Null ids sort last, so ``component_id`` is null only if there is no other id.
        """
        component_id = col("keeper.doc_id")
        return self._keepers(docs).select(
            "key.doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            col("key.doc_id").eqNullSafe(component_id).alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row of ``docs`` per cluster, choosing one with the lowest id."""
        key_col = unique_name("key")
        canonical_keys = (
            self._keepers(docs).filter("key = keeper").select(col("key").alias(key_col))
        )
        # Duplicate rows are combined before the shuffle, which the join then reuses.
        distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates(
            [key_col]
        )
        return distinct_docs.join(canonical_keys.distinct(), key_col).drop(key_col)

    def _keepers(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and ``keeper``, the canonical (lowest) key of its cluster."""
        texts = docs.select(document_key().alias("key"), "text")
        schema = f"key {texts.dtypes[0][1]}, n_shingles bigint, fingerprint binary, buckets array<bigint>"
        with Workspace(docs.sparkSession) as work:
            sketches = work.store(map_chunks(texts, self._sketch, schema))
            nodes = work.store(
                sketches.filter("n_shingles > 0")
                .groupBy("fingerprint")
                .agg(
                    F.min("key").alias("key"),
                    first("buckets").alias("buckets"),
                    count("*").alias("count"),
                )
                .withColumn("node", monotonically_increasing_id())
            )
            canonical_keys = _select_canonical_keys(
                nodes, connected_components(self._links(texts, nodes, work)), work
            )
            labelled = skew_safe_lookup_join(
                sketches.drop("buckets"), canonical_keys, "fingerprint", nodes, "left"
            )
            return store(
                labelled.select(
                    "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
                )
            )

    def _sketch(self, chunk: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(chunk["text"], self.shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "buckets": build_list_array(
                np.full(len(shingle_sets), self.bands),
                compute_lsh_buckets(shingle_sets, self.bands, self.band_rows).ravel(),
            ),
        }

    def _links(self, texts: DataFrame, nodes: DataFrame, work: Workspace) -> DataFrame:
        """Return verified edges that yield the same components as comparing all pairs that share a bucket."""
        node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
        bucket_sizes = work.store(
            node_buckets.groupBy("bucket").count().filter("count > 1")
        )
        members = work.store(
            skew_safe_lookup_join(node_buckets, bucket_sizes, "bucket", bucket_sizes)
        )
        shingle_sets = work.store(
            self._full_sets(
                texts, nodes.join(members.select("node").distinct(), "node")
            )
        )

        edges = work.store(
            self._confirm(
                work.store(_pair_with_bucket_centres(members, bucket_sizes)),
                shingle_sets,
            )
        )
        unresolved = work.store(
            _find_unresolved_nodes(
                members, bucket_sizes, work.store(connected_components(edges))
            )
        )
        candidate_pairs = work.store(
            self._prefix_pairs(shingle_sets.join(unresolved, "node"), work)
        )
        return edges.union(self._confirm(candidate_pairs, shingle_sets))

    def _full_sets(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Recompute ``shingles`` per ``node``. Few nodes share a bucket, so this is cheaper than storing all sets."""

        def compute_shingles(chunk: pa.RecordBatch) -> Columns:
            shingle_sets = build_shingle_sets(chunk["text"], self.shingle_words)
            return {
                "shingles": build_list_array(
                    np.array([len(shingles) for shingles in shingle_sets]),
                    np.concatenate(shingle_sets).view(np.int64),
                )
            }

        node_texts = (
            texts.join(nodes.select("key", "node"), "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        return map_chunks(
            node_texts, compute_shingles, "node bigint, shingles array<bigint>"
        )

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        overlap = overlap.cast("bigint")
        return 100 * overlap >= self.percent * (size - overlap + other_size)

    def _confirm(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the ``src``-``dst`` pairs that meet the similarity threshold. ``dst`` may be heavily skewed."""
        with_src_shingles = pairs.join(shingle_sets.toDF("src", "own"), "src")
        dst_counts = pairs.groupBy("dst").count()
        joined = skew_safe_lookup_join(
            with_src_shingles,
            shingle_sets.toDF("dst", "other"),
            "dst",
            dst_counts,
            slice_rows=TEXT_SLICE_ROWS,
        )
        overlap = F.size(array_intersect("own", "other"))
        return joined.filter(
            self._suffices(overlap, F.size("own"), F.size("other"))
        ).select("src", "dst")

    def _prefixes(self, shingle_sets: DataFrame, work: Workspace) -> DataFrame:
        """Return each node's shingles that could be the rarest it shares with a similar node in another component.

        ``rest`` counts the node's shingles from that one on, in ascending frequency order, and bounds their overlap.
        """
        postings = shingle_sets.selectExpr(
            "node",
            "component",
            "size(shingles) AS size",
            "explode(shingles) AS shingle",
        )
        cross_component_shingles = work.store(
            postings.groupBy("shingle")
            .agg(
                count("*").alias("count"),
                (F.min("component") < F.max("component")).alias("crossing"),
            )
            .filter("crossing")
            .drop("crossing")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        shared_postings = skew_safe_lookup_join(
            postings, cross_component_shingles, "shingle", cross_component_shingles
        )
        ranked = shared_postings.withColumn("rest", row_number().over(frequency_window))
        return work.store(
            ranked.filter(self._suffices(col("rest"), col("size"), col("rest"))).drop(
                "count"
            )
        )

    def _prefix_pairs(self, shingle_sets: DataFrame, work: Workspace) -> DataFrame:
        """Return candidate pairs: a superset of the similar pairs whose nodes are in different components.

        Nodes in a shingle's largest component are only targets, never probes. Probes are first joined to the shingle's
        distinct (``size``, ``rest``) groups, so that one check prunes all nodes in a group.
        """
        prefixes = self._prefixes(shingle_sets, work)
        largest_components = work.store(
            prefixes.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                max_by("component", "count").alias("leader"),
                F.sum("count").alias("count"),
            )
        )
        probes = skew_safe_lookup_join(
            prefixes, largest_components.drop("count"), "shingle", largest_components
        ).filter("component != leader")
        targets = prefixes.selectExpr(
            "shingle",
            "size AS other_size",
            "rest AS other_rest",
            "node AS dst",
            "component AS other_component",
        )
        join_keys = ["shingle", "other_size", "other_rest"]
        return (
            probes.join(targets.select(join_keys).distinct(), "shingle")
            .filter(
                self._suffices(
                    least("rest", "other_rest"), col("size"), col("other_size")
                )
            )
            .join(targets, join_keys)
            .filter("other_component = leader OR other_component < component")
            .selectExpr("node AS src", "dst")
            .distinct()
        )


def _pair_with_bucket_centres(members: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Pair each node with the centre of each of its buckets: the member with the most collisions across all bands."""
    collision_counts = members.withColumn(
        "meetings", F.sum("count").over(Window.partitionBy("node"))
    )
    centres = collision_counts.groupBy("bucket").agg(
        max_by("node", struct("meetings", "node")).alias("dst")
    )
    pairs = skew_safe_lookup_join(members, centres, "bucket", bucket_sizes).selectExpr(
        "node AS src", "dst"
    )
    return pairs.filter("src != dst").distinct()


def _find_unresolved_nodes(
    members: DataFrame, bucket_sizes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``node`` and ``component`` for buckets that span components and contain pairs not yet compared."""
    labelled = members.filter("count > 2").join(components, "node", "left")
    labelled = labelled.select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    split_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("split"))
        .filter("split")
    )
    return (
        skew_safe_lookup_join(labelled, split_buckets, "bucket", bucket_sizes)
        .select("node", "component")
        .distinct()
    )


def _select_canonical_keys(
    nodes: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Return each node's ``fingerprint`` and ``keeper``, the lowest key in its component."""
    labelled = nodes.join(components, "node", "left")
    labelled = work.store(
        labelled.select(
            "fingerprint", "key", coalesce("component", "node").alias("component")
        )
    )
    min_keys = work.store(
        labelled.groupBy("component").agg(
            F.min("key").alias("keeper"), count("*").alias("count")
        )
    )
    return skew_safe_lookup_join(labelled, min_keys, "component", min_keys).select(
        "fingerprint", "keeper"
    )
