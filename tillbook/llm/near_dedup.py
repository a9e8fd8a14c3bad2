"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

Identical texts map to one node. Nodes whose signatures match in a band share a bucket, and the
clusters are the connected components of all pairs in a bucket that meet the similarity threshold.
Those pairs are never fully enumerated:

1. Each node is verified against the pivot of each of its buckets: the member with the most
   collisions across all bands, and therefore the most central. This links nearly all duplicates.
2. In buckets that still span several clusters, a node's shingles that occur in no other cluster
   give an upper bound on its similarity. This prunes texts that only share a passage.
3. Remaining candidates are compared exactly, in bounded-size tiles that emit only spanning edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import settle, unpack_row, wrap
from tillbook.llm.probminhash import Shingles, probability_jaccard
from tillbook.llm.tasks import Batches, decode_utf8, map_blocks, encode_utf8
from tillbook.llm.words import offsets_to_run_ids
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_salted, union_all

# Allow for floating-point error so that a similarity exactly at the threshold passes.
_ROUNDING_TOLERANCE = 1e-9
_MAX_BROADCAST_GROUPS = 250_000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds texts whose probability Jaccard similarity is at least `threshold`.

    A pair with similarity s matches in no band with probability (1 - s ** band_slots) ** bands,
    which by default is 3 in a million at the threshold. `tile_shingles` bounds per-task memory and
    does not affect the result.

    Null texts are treated as empty. Texts without words match only identical texts, and texts
    shorter than a shingle match only those with the same words. Case and punctuation are ignored.
    Long texts are not truncated, input column names cannot collide with internal ones, and empty
    input returns no rows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    tile_shingles: int = 100_000

    def classes(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `class_id`, the lowest id in its cluster.

        Rows with null or duplicate ids are clustered by text like any other row. A cluster with
        only null ids has a null `class_id`.
        """
        signatures_df = self._sign(docs_df)
        clusters_df = self._keepers(docs_df, signatures_df).select("digest", "class_id")
        digests_df = signatures_df.select("doc_id", "digest")
        return join_salted(digests_df, clusters_df, ["digest"], F.col("doc_id")).drop(
            "digest"
        )

    def keep_one(self, docs_df: DataFrame) -> DataFrame:
        """Deduplicate to the row with the lowest `doc_id` per cluster, preserving all columns.

        Null ids sort last. If several rows share the lowest id, exactly one is kept.
        """
        canonical_df = self._keepers(docs_df, self._sign(docs_df)).filter("is_kept")
        canonical_keys_df = settle(
            canonical_df.select(_row_key("class_id", "digest").alias("key"))
        )
        # Duplicate rows are dropped map-side, and the join reuses the same shuffle.
        deduped_df = wrap(
            docs_df, key=_row_key("doc_id", _text_digest())
        ).dropDuplicates(["key"])
        return unpack_row(deduped_df.join(canonical_keys_df, "key", "left_semi"))

    def _sign(self, docs_df: DataFrame) -> DataFrame:
        """Compute each row's text digest, shingle count, and LSH bucket for every band."""

        def compute_signatures(batches: Batches) -> Batches:
            for batch in batches:
                shingles = Shingles.of(decode_utf8(batch["text"]), self.shingle_words)
                keys = shingles.band_keys(self.bands, self.band_slots).ravel()
                buckets = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * self.bands, keys
                )
                columns = [
                    batch["doc_id"],
                    batch["digest"],
                    np.diff(shingles.bounds),
                    buckets,
                ]
                yield pa.record_batch(columns, ["doc_id", "digest", "size", "buckets"])

        schema = "doc_id long, digest binary, size long, buckets array<long>"
        return settle(map_blocks(_texts(docs_df), compute_signatures, schema))

    def _keepers(self, docs_df: DataFrame, signatures_df: DataFrame) -> DataFrame:
        """Return each distinct text's `digest` and `class_id`; `is_kept` marks canonical texts."""
        distinct_df = signatures_df.groupBy("digest", "size", "buckets").agg(
            F.min("doc_id").alias("doc_id")
        )
        nodes_df = settle(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )
        components_df = self._components(docs_df, nodes_df)
        labelled_df = settle(
            _with_component(nodes_df.select("node", "digest", "doc_id"), components_df)
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest"
        )
        canonical_df = labelled_df.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        return join_salted(
            labelled_df, canonical_df, ["component"], F.col("node")
        ).select(
            "digest",
            F.col("first.doc_id").alias("class_id"),
            (F.col("digest") == F.col("first.digest")).alias("is_kept"),
        )

    def _components(self, docs_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
        banded_df = nodes_df.select(
            F.explode("buckets").alias("bucket"), "node", "size"
        )
        collisions_df = _filter_groups(
            banded_df, "bucket", F.count("*") > 1, company=F.count("*")
        )
        total_collisions = F.sum("company").over(Window.partitionBy("node"))
        members_df = settle(collisions_df.withColumn("company", total_collisions))
        candidate_keys_df = nodes_df.join(
            members_df.select("node").distinct(), "node"
        ).select("node", _row_key("doc_id", "digest").alias("key"))
        texts_df = _texts(docs_df).select(
            _row_key("doc_id", "digest").alias("key"), "text"
        )
        node_texts_df = settle(
            texts_df.dropDuplicates(["key"]).join(candidate_keys_df, "key").drop("key")
        )

        components_df = connected_components(
            self._links(self._stars(members_df), node_texts_df), "one", "other"
        )
        unresolved_df = settle(
            _filter_multi_component_keys(
                _with_component(members_df.drop("company"), components_df), "bucket"
            )
        )
        new_edges_df = settle(
            self._links(
                self._tiles(self._hopeful(unresolved_df, node_texts_df)), node_texts_df
            )
        )
        if new_edges_df.isEmpty():
            return components_df
        return connected_components(new_edges_df.union(components_df), "one", "other")

    def _stars(self, members_df: DataFrame) -> DataFrame:
        """Build tiles that compare one pivot with a block of the nodes sharing a bucket with it."""
        with_pivot_df = _filter_groups(
            members_df, "bucket", pivot=F.max(F.struct("company", "node"))["node"]
        )
        pairs_df = settle(
            with_pivot_df.filter("node != pivot")
            .select("pivot", "node", "size")
            .distinct()
        )
        # Count each text as at least 1% of a tile, which also bounds the rows per tile.
        effective_size = F.greatest("size", F.lit(self.tile_shingles // 100))
        sized_df = _filter_groups(
            pairs_df, "pivot", blocks=self._blocks(F.sum(effective_size))
        )
        targets_df = settle(
            sized_df.select("pivot", _node_salt("blocks").alias("block"), "node")
        )
        probes_df = targets_df.withColumn("node", F.col("pivot")).distinct()
        tile_id = F.xxhash64("pivot", "block").alias("tile")
        role_cols = F.col("node").alias("component"), (
            F.col("node") == F.col("pivot")
        ).alias("probes")
        return targets_df.union(probes_df).select(tile_id, "node", *role_cols)

    def _hopeful(self, unresolved_df: DataFrame, node_texts_df: DataFrame) -> DataFrame:
        """Prune multi-cluster buckets to the members that could still match another cluster.

        Let u be the fraction of a text's shingle weight found in no other cluster, with odds
        u / (1 - u). The similarity of two texts is at most 1 / (1 + the sum of their odds).
        """

        def explode_shingles(batches: Batches) -> Batches:
            for batch in batches:
                shingles = Shingles.of(decode_utf8(batch["text"]), self.shingle_words)
                rows = batch.select(["node", "component"]).take(
                    offsets_to_run_ids(shingles.bounds)
                )
                rows = rows.append_column(
                    "shingle", pa.array(shingles.hashes.view(np.int64))
                )
                yield rows.append_column("weight", pa.array(shingles.weights))

        texts_df = node_texts_df.join(
            unresolved_df.select("node", "component").distinct(), "node"
        )
        schema = "node long, component long, shingle long, weight double"
        shingles_df = settle(map_blocks(texts_df, explode_shingles, schema))
        shared_shingles_df = _filter_multi_component_keys(shingles_df, "shingle")
        max_odds = 1 / (self.threshold - 2 * _ROUNDING_TOLERANCE) - 1
        odds_df = shared_shingles_df.groupBy("node").agg(
            (1 / F.sum("weight") - 1).alias("odds")
        )
        scored_df = settle(
            unresolved_df.join(odds_df.filter(F.col("odds") <= max_odds), "node")
        )
        with_min_odds_df = _filter_groups(scored_df, "bucket", lowest=F.min("odds"))
        candidates_df = with_min_odds_df.filter(
            F.col("odds") + F.col("lowest") <= max_odds
        )
        return settle(candidates_df.drop("odds", "lowest"))

    def _tiles(self, members_df: DataFrame) -> DataFrame:
        """Build tiles that compare all but a bucket's largest cluster with the whole bucket.

        Both sides are split into blocks. Buckets with identical members are deduplicated.
        """
        component_stats_df = members_df.groupBy("bucket", "component").agg(
            F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("roster")
        )
        grids_df = (
            component_stats_df.groupBy("bucket")
            .agg(
                F.bit_xor("roster").alias("roster"),
                F.max(F.struct("size", "component"))["component"].alias("largest"),
                self._blocks(F.sum("size")).alias("columns"),
                self._blocks(F.sum("size") - F.max("size")).alias("rows"),
            )
            .filter(F.col("rows") > 0)
            .groupBy("roster", "largest", "columns", "rows")
            .agg(F.min("bucket").alias("bucket"))
        )
        with_grid_df = join_salted(
            members_df, settle(grids_df), ["bucket"], F.col("node")
        )
        probes_df = with_grid_df.filter("component != largest").withColumn(
            "column", _explode_salts("columns")
        )
        targets_df = with_grid_df.withColumn("row", _explode_salts("rows"))
        assignment_dfs = [
            probes_df.withColumns({"row": _node_salt("rows"), "probes": F.lit(True)}),
            targets_df.withColumns(
                {"column": _node_salt("columns"), "probes": F.lit(False)}
            ),
        ]
        tile_id = F.xxhash64("bucket", "row", "column").alias("tile")
        grouped = union_all(assignment_dfs).groupBy(tile_id, "node", "component")
        return settle(grouped.agg(F.bool_or("probes").alias("probes")))

    def _blocks(self, shingle_count: Column) -> Column:
        return F.ceil(shingle_count / self.tile_shingles)

    def _links(self, assignments_df: DataFrame, node_texts_df: DataFrame) -> DataFrame:
        def verify_tile(tile: pa.Table) -> pa.Table:
            pairs = np.array(list(self._similar_pairs(tile)), np.int64).reshape(-1, 2)
            return pa.table(list(tile["node"].to_numpy()[pairs.T]), ["one", "other"])

        tiles = join_salted(
            assignments_df, node_texts_df, ["node"], F.col("tile")
        ).groupBy("tile")
        return tiles.applyInArrow(verify_tile, "one long, other long")

    def _similar_pairs(self, tile: pa.Table) -> Iterator[tuple[int, int]]:
        """Compare probe rows with all other rows, yielding only pairs that merge two components."""
        hashes, weights, bounds = Shingles.of(
            decode_utf8(tile["text"]), self.shingle_words
        )
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        components = tile["component"].to_numpy().copy()
        min_similarity = self.threshold - _ROUNDING_TOLERANCE
        starts = bounds[:-1]
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            probe_slice = slice(bounds[probe], bounds[probe + 1])
            weight_by_shingle = np.zeros(len(unique_hashes))
            weight_by_shingle[shingle_ids[probe_slice]] = weights[probe_slice]
            probe_weights = weight_by_shingle[shingle_ids]
            # Similarity cannot exceed the total weight of the shared shingles in either text.
            upper_bounds = np.minimum(
                np.add.reduceat(probe_weights, starts),
                np.add.reduceat(weights * (probe_weights > 0), starts),
            )
            for target in np.flatnonzero(upper_bounds >= min_similarity):
                if components[target] != components[probe]:
                    shared_idx = bounds[target] + np.flatnonzero(
                        probe_weights[bounds[target] : bounds[target + 1]]
                    )
                    if (
                        probability_jaccard(
                            probe_weights[shared_idx], weights[shared_idx]
                        )
                        >= min_similarity
                    ):
                        components[components == components[target]] = components[probe]
                        yield probe, target


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(encode_utf8("text"), 256), 1, 32))


def _row_key(id_col: str, digest: Column | str) -> Column:
    """Build a null-safe join key from a row's id and text digest."""
    id_string = F.coalesce(F.col(id_col).cast("long").cast("string"), F.lit(""))
    return F.concat(digest, id_string.cast("binary"))


def _texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        F.col("doc_id").cast("long"),
        _text_digest().alias("digest"),
        encode_utf8("text").alias("text"),
    )


def _explode_salts(num_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))


def _node_salt(num_salts_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_salts_col))


def _with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = nodes_df.join(components_df, "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def _filter_groups(
    df: DataFrame, key: str, having: Column | None = None, **aggregates: Column
) -> DataFrame:
    """Return rows whose group satisfies `having`, with the group's aggregates added as columns."""
    groups_df = df.groupBy(key).agg(
        F.count("*").alias("group_rows"),
        (F.lit(True) if having is None else having).alias("is_wanted"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    matching_groups_df = settle(groups_df.filter("is_wanted"))
    aggregates_df = matching_groups_df.select(key, *aggregates)
    if matching_groups_df.count() <= _MAX_BROADCAST_GROUPS:
        return df.join(F.broadcast(aggregates_df), key)
    return join_salted(
        df,
        aggregates_df,
        [key],
        F.col("node"),
        keys_of=matching_groups_df,
        weight="group_rows",
    )


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key occurs in more than one component."""
    return _filter_groups(df, key, F.min("component") != F.max("component"))
