"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using a grouped prefix-filter join.

See Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). Two sorted sets can only be similar if
their short prefixes share a value. The steps are:

1. Deduplicate documents with identical sets, then group those with the same prefix and set size.
2. Generate candidates: groups that share a prefix value and pass the size and positional filters.
3. Expand the candidate groups into their members and verify them on their full sets.
4. Compute connected components, each labelled with its minimum id.

Candidate pairs are never materialized as rows. Groups that pass the filters on the same value form a
neighbourhood, keyed by the lowest group id (``owner``); a task compares the groups in a neighbourhood and emits
at most one edge per document. Large neighbourhoods are split into blocks. Each block is first compared with a
pilot block, and members connected in that pass are not compared with each other, so a large cluster of near
duplicates takes linear work. Work is quadratic only when many documents pass the filters without being
connected, and it is then distributed across tasks.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    hash_sequences,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from tillhouse.llm.frames import (
    broadcast_ids_if_small,
    select_id_and_text,
    unwrap_rows,
    wrap_rows,
)
from tillhouse.llm.graph import lowest_linked_ids, union_components
from tillhouse.llm.shingles import Sets, Shingler
from tillhouse.llm.workers import map_texts
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize, staged

_SIGNATURES_SCHEMA = (
    "doc_id long, size long, group_hash long, set_hash long, prefix array<long>"
)
_EDGES_SCHEMA = "owner long, node long, root long"
# Shingle budget per document position in a block. Longer documents occupy more than one position.
_SHINGLES_PER_POSITION = 1024
# Neighbourhoods up to this many positions are verified in batches, since UDF call overhead outweighs their comparisons.
_POOLED_POSITIONS = 8
_NEIGHBOURHOODS_PER_POOL = 16
_COLUMNS_PER_MATMUL = 4096


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, block_docs: int = 512
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by Jaccard similarity at or above the threshold.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is represented by the set
    of distinct shingles in its full text; a text shorter than one shingle forms a single shingle. Null or blank
    texts have an empty set and match nothing. Rows with a null id also match nothing. Duplicate rows each get a
    result; an id shared by different texts can merge their clusters. Other columns are ignored, and empty
    input produces an empty result.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        words: Number of words per shingle.
        threshold: Minimum similarity for a match, in (0, 1]. Compared without rounding.
        block_docs: Approximate number of documents per block, fewer if they are long. Each task compares two
            blocks. Does not affect the result.

    Returns:
        One row per input row: ``doc_id``; ``n_shingles``, the size of its shingle set; and ``component_id``,
        the minimum id in its connected component, which may be its own.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    docs = select_id_and_text(docs)
    shingler = docs.sparkSession.sparkContext.broadcast(
        Shingler.for_corpus(docs, words)
    )
    measure = _Measure(shingler, Fraction(threshold).limit_denominator(1_000_000))
    with staged(map_texts(docs, measure.signatures, _SIGNATURES_SCHEMA)) as signatures:
        doc_hashes = materialize(signatures.drop("prefix"))
        is_valid = (F.col("size") > 0) & F.col("doc_id").isNotNull()
        members = materialize(
            doc_hashes.filter(is_valid)
            .groupBy("group_hash", "set_hash", "size")
            .agg(F.min("doc_id").alias("node"))
        )
        neighbourhoods = _build_candidate_neighbourhoods(
            signatures.filter(is_valid), measure.threshold
        )
    candidates = materialize(
        members.join(neighbourhoods, "group_hash").select("owner", "node", "size")
    )
    candidate_ids = broadcast_ids_if_small(
        candidates.select(F.col("node").alias("doc_id"))
    )
    with staged(
        docs.join(candidate_ids, "doc_id", "left_semi").distinct().toDF("node", "text")
    ) as texts:
        roots = lowest_linked_ids(_find_edges(candidates, texts, measure, block_docs))
    components = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return join_lookup(
        doc_hashes, components, ["group_hash", "set_hash", "size"], "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(is_valid, F.col("root"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each :func:`near_duplicate_groups` cluster, preserving all columns.

    Ties on id are broken by ascending text, nulls last. Rows with a null id are always kept.
    """
    id_stats = (
        near_duplicate_groups(docs, words, threshold)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            (F.max("component_id") == F.col("doc_id")).alias("stays"),
            F.count("*").alias("rows"),
        )
    )
    affected_ids = materialize(id_stats.filter(~F.col("stays") | (F.col("rows") > 1)))
    rows = wrap_rows(docs, doc_id=F.col("doc_id").cast("long"))
    deduped = rows.join(
        broadcast_ids_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    tied_ids = affected_ids.filter("stays").select("doc_id")
    if not tied_ids.isEmpty():
        first_row = F.min_by(
            "row", F.struct(F.col("row.text").isNull(), "row.text")
        ).alias("row")
        deduped = deduped.unionByName(
            rows.join(broadcast_ids_if_small(tied_ids), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
    return unwrap_rows(deduped)


def _build_candidate_neighbourhoods(
    signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(owner, group_hash)`` rows such that any two documents that could match share an owner."""
    grouped = signatures.groupBy("group_hash", "size", "prefix").agg(
        F.min("doc_id").alias("group"),
        (F.min("set_hash") != F.max("set_hash")).alias("mixed"),
    )
    with staged(grouped) as groups, staged(
        _find_shared_prefix_values(groups, threshold)
    ) as postings:
        size = F.col("size")
        max_match_size = F.col("reach")

        def size_band(set_size: Column) -> Column:
            return F.floor(F.log(set_size) / max(-math.log(threshold), 0.01))

        # Aggregate the postings that can be the smaller set of a matching pair, by value and size band.
        band_index = (
            postings.filter(max_match_size >= size)
            .groupBy("value", size_band(size).alias("band"))
            .agg(
                F.min("group").alias("owner"),
                F.min(size).alias("smallest"),
                F.max(max_match_size).alias("farthest"),
            )
        )
        min_match_size = F.expr(
            f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
        )
        probes = postings.withColumn(
            "band",
            F.explode(
                F.sequence(
                    size_band(min_match_size), size_band(F.least(size, max_match_size))
                )
            ),
        )
        candidates = join_lookup(probes, band_index, ["value", "band"]).filter(
            (F.col("smallest") <= F.least(size, max_match_size))
            & (size <= F.col("farthest"))
            & (F.col("group") != F.col("owner"))
        )
        memberships = candidates.select(
            "owner", F.explode(F.array("owner", "group")).alias("group")
        ).unionByName(
            groups.filter("mixed").select(F.col("group").alias("owner"), "group")
        )
        group_hashes = groups.select("group", "group_hash")
        return materialize(
            memberships.distinct()
            .join(group_hashes, "group")
            .select("owner", "group_hash")
        )


def _find_shared_prefix_values(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the postings for prefix values that occur in more than one group.

    ``reach`` is the maximum size of a set that could match the group if this were their first common value.
    """
    numerator_plus_denominator = threshold.numerator + threshold.denominator
    postings = groups.select(
        "group", "size", F.posexplode("prefix").alias("place", "value")
    )
    shared_values = postings.groupBy("value").count().filter(F.col("count") > 1)
    max_match_size = F.expr(
        f"(size - place) * {numerator_plus_denominator} div {threshold.numerator} - size"
    )
    return join_lookup(postings, shared_values, "value", "left_semi").select(
        "value", "group", "size", max_match_size.alias("reach")
    )


def _find_edges(
    members: DataFrame, texts: DataFrame, measure: "_Measure", block_docs: int
) -> DataFrame:
    """Verify each neighbourhood's candidates and return ``(node, root)`` edges spanning its connected components."""
    block = F.col("block")
    num_blocks = F.col("blocks")
    num_positions = F.greatest(F.col("size") / _SHINGLES_PER_POSITION, F.lit(1))

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, num_positions)) / block_docs),
            F.count_if(condition),
        )

    def verify_block_pairs(assigned: DataFrame, partner_blocks: Column) -> DataFrame:
        paired = join_lookup(assigned, texts, "node").withColumn(
            "partner", F.explode(partner_blocks)
        )
        tiles = paired.select(
            "owner",
            "node",
            "block",
            "text",
            F.sort_array(F.array(block, "partner")).alias("tile"),
        )
        return materialize(
            tiles.groupBy("owner", "tile").applyInArrow(
                lambda tile: measure.links(tile), _EDGES_SCHEMA
            )
        )

    is_pooled = (F.sum(num_positions) <= min(_POOLED_POSITIONS, block_docs)).alias(
        "pooled"
    )
    block_counts = materialize(
        members.groupBy("owner").agg(
            count_blocks(F.lit(True)).alias("blocks"), is_pooled
        )
    )
    pool_id = F.xxhash64(
        F.pmod(
            F.xxhash64("owner"),
            F.lit(block_counts.count() // _NEIGHBOURHOODS_PER_POOL + 1),
        )
    )
    assigned = join_lookup(members, block_counts, "owner").withColumns(
        {
            "block": F.pmod(F.xxhash64("node"), num_blocks),
            "owner": F.when(F.col("pooled"), pool_id).otherwise(F.col("owner")),
        }
    )
    pilot_partners = F.when(
        block == 0, F.sequence(F.lit(1), F.greatest(num_blocks - 1, F.lit(1)))
    ).otherwise(F.array(F.lit(0)))
    pilot_edges = verify_block_pairs(assigned, pilot_partners)
    large_neighbourhoods = block_counts.filter(num_blocks > 2).select("owner")
    if large_neighbourhoods.isEmpty():
        return pilot_edges.select("node", "root")

    large_neighbourhood_edges = join_lookup(
        pilot_edges, large_neighbourhoods, "owner", "left_semi"
    )
    root_counts = large_neighbourhood_edges.groupBy("owner", "root").count()
    top_roots = root_counts.groupBy("owner").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    connected = join_lookup(
        large_neighbourhood_edges, top_roots, ["owner", "root"]
    ).select("owner", "node", F.lit(True).alias("settled"))
    flagged = join_lookup(members, large_neighbourhoods, "owner", "left_semi").join(
        connected.distinct(), ["owner", "node"], "left"
    )
    flagged = materialize(flagged.fillna({"settled": False}))
    is_connected = F.col("settled")
    block_counts = flagged.groupBy("owner").agg(
        count_blocks(~is_connected).alias("open"),
        count_blocks(is_connected).alias("closed"),
    )
    # Blocks of unresolved members ("open") are numbered from 0 upwards and compared with every block.
    # Blocks of members already connected to the most frequent root ("closed") are numbered from -1 downwards.
    node_hash = F.xxhash64("node")
    assigned = join_lookup(
        flagged, block_counts.filter(F.col("open") > 0), "owner"
    ).withColumn(
        "block",
        F.when(is_connected, -1 - F.pmod(node_hash, "closed")).otherwise(
            F.pmod(node_hash, "open")
        ),
    )
    remaining_edges = verify_block_pairs(
        assigned,
        F.sequence(
            F.when(is_connected, 0).otherwise(-F.col("closed")), F.col("open") - 1
        ),
    )
    return pilot_edges.unionByName(remaining_edges).select("node", "root")


class _Measure(NamedTuple):
    """Executor-side signature computation and Jaccard verification."""

    shingler: Broadcast
    threshold: Fraction

    def signatures(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each document's set size and prefix, a hash of the two, and a hash of the full set."""
        sets = self.shingler.value.sets(docs["text"])
        prefixes, group_hashes = self._prefixes(sets)
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "size": sets.sizes,
                "group_hash": group_hashes,
                "set_hash": hash_sequences(*sets, seed=1).view(np.int64),
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefixes.sizes), prefixes.values.view(np.int64)
                ),
            }
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return an edge from each matched document in the tile to the first document in its component."""
        tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
        sets = self.shingler.value.sets(tile["text"].combine_chunks())
        numerator, denominator = self.threshold.as_integer_ratio()

        prefixes, group_hashes = self._prefixes(sets)
        _, representatives, group_indices = np.unique(
            group_hashes, return_index=True, return_inverse=True
        )
        size_mask = (
            denominator * sets.sizes[representatives, None]
            >= numerator * sets.sizes[representatives]
        )
        group_pairs = (
            (_intersection_sizes(prefixes.take(representatives)) > 0)
            & size_mask
            & size_mask.T
        )

        member_pairs = np.triu(group_pairs[group_indices][:, group_indices], 1)
        members = np.flatnonzero(member_pairs.any(axis=0) | member_pairs.any(axis=1))
        overlaps = _intersection_sizes(sets.take(members))
        sizes = sets.sizes[members]
        is_similar = denominator * overlaps >= numerator * (
            sizes[:, None] + sizes - overlaps
        )
        roots = union_components(
            np.arange(len(members)),
            *np.nonzero(is_similar & member_pairs[members][:, members]),
        )

        nodes = tile["node"].to_numpy()[members]
        has_match = np.bincount(roots)[roots] > 1
        owner = pa.repeat(tile["owner"][0], int(has_match.sum()))
        return pa.table(
            {"owner": owner, "node": nodes[has_match], "root": nodes[roots[has_match]]}
        )

    def _prefixes(self, sets: Sets) -> tuple[Sets, np.ndarray]:
        """Return each set's prefix, which any similar set must overlap, and a hash of the prefix and set size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        lengths = np.minimum(
            sets.sizes * (denominator - numerator) // denominator + 1, sets.sizes
        )
        prefixes = sets.take(np.arange(len(lengths)), lengths)
        return prefixes, hash_sequences(*prefixes).view(np.int64) + sets.sizes


def _intersection_sizes(sets: Sets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix of shared values by its transpose."""
    sort_order = np.argsort(sets.values, kind="stable")
    doc_freqs = np.diff(run_offsets(sets.values[sort_order]))
    rows = parent_indices(sets.sizes)[sort_order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    overlaps = np.zeros((len(sets.sizes),) * 2, np.int64)
    for start in range(0, len(doc_freqs), _COLUMNS_PER_MATMUL):
        columns = parent_indices(doc_freqs[start : start + _COLUMNS_PER_MATMUL])
        incidence = np.zeros((len(overlaps), columns[-1] + 1), np.float32)
        incidence[rows[offsets[start] : offsets[start] + len(columns)], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, sets.sizes)
    return overlaps
