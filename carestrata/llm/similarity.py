"""A Jaccard self-join on word shingles with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Identical texts are deduplicated into one node with a MinHash signature. Nodes whose signatures
   match on an LSH band are candidate pairs.
2. Nodes are grouped by their largest LSH bucket and partitioned into cells of bounded size. A tile
   is a pair of cells, restricted to the nodes that share a bucket with the other cell. Each
   candidate pair therefore falls in exactly one tile, and a skewed bucket spans many tasks.
3. Within a tile, signatures are compared incrementally. A pair is pruned as soon as the
   posterior probability that it reaches the threshold falls below the tolerance.
4. Texts are shuffled only to tiles where they still have a candidate, for exact verification. A
   tile emits each node's link count and a spanning forest; the pairs themselves stay in the task.

No bucket is capped or skipped. Buckets too large for one cell are merged into groups, whose texts
are first compared with the group's centre. Texts close enough to it are guaranteed to link to each
other and form a clique, whose links are counted in linear time. All other pairs use the tiles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from carestrata.llm.frames import (
    digest,
    doc_id,
    map_groups,
    text,
    make_text_udf,
    unpack_row_struct,
    row_struct,
)
from carestrata.llm.lookups import LookupTable
from carestrata.llm.minhash import (
    SIGNATURE_TYPE,
    exact_jaccard_similarities,
    find_component_roots,
    build_pruning_schedule,
    band_collision_matrix,
    signatures,
    similarity_lower_bounds,
    prune_candidate_pairs,
)
from carestrata.llm.texts import texts_to_buffer, buffer_to_texts
from carestrata.operators.graphs import connected_components
from carestrata.operators.joins import join_null_safe, join_skewed
from carestrata.session import create_small_dataframe
from carestrata.sources.workspace import materialise, materialise_with_metric

_ROW_KEY = ["doc_id", "digest"]
_TILE_KEY = ["low_cell", "high_cell"]
_CLIQUE_SCHEMA = "node long, copies long, clique long"

# Number of texts sampled from each group of oversized buckets to estimate its centre.
_NUM_EXEMPLARS = 7


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity criteria and candidate search settings for the self-join.

    With the defaults, a pair exactly at the threshold has a 3 in a million chance of sharing no
    band and about a 1 in a million chance of being pruned; more similar pairs are missed far less
    often. A lower threshold needs fewer ``band_rows``. Cell size never affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    bands: int = 42
    band_rows: int = 6
    seed: int = 0
    cell_texts: int = 1024
    cell_bytes: int = 2 << 20

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and sizes must be positive"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows


def _minhash_signature(settings: SimilarityJoinSettings) -> Column:
    def compute_signatures(texts: pa.Array) -> pa.Array:
        minhashes = signatures(
            texts, settings.shingle_words, settings.hashes, settings.seed
        )
        return buffer_to_texts(
            minhashes,
            np.arange(len(texts) + 1) * minhashes[0].nbytes,
            pa.large_binary(),
        )

    return make_text_udf(compute_signatures, "binary")(text()).alias("signature")


def _build_nodes(doc_signatures: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest id and counting its ``copies``."""
    is_id_null = isnull("doc_id").alias("no_id")
    canonical = F.min(struct(is_id_null, "doc_id", "node", "size", "signature"))
    deduplicated = doc_signatures.groupBy("digest").agg(
        canonical.alias("first"), count("*").alias("copies")
    )
    return deduplicated.select("digest", "copies", "first.*")


def _find_shared_buckets(
    nodes: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return (``node``, ``bucket``, ``members``) for LSH buckets with more than one node."""
    band_bytes = settings.band_rows * SIGNATURE_TYPE.itemsize
    bucket_keys = [
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(settings.bands)
    ]
    entries = nodes.select("node", explode(array(bucket_keys)).alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("members")).where("members > 1")
    )
    return join_skewed(entries, shared_buckets, ["bucket"], "inner")


def _assign_primary_buckets(entries: DataFrame) -> DataFrame:
    """Return each node's largest bucket as ``home``, a numeric key that sorts by bucket size."""
    bucket_rank = col("members").cast("decimal(15)") * lit(1 << 62) + shiftright(
        "bucket", 2
    )
    return entries.groupBy("node").agg(F.max(bucket_rank).alias("home"))


def _assign_cells(
    node_groups: DataFrame, nodes: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Add ``cell`` by hash-partitioning each ``home`` group into cells of bounded size."""
    weight = greatest(col("size") / settings.cell_bytes, lit(1 / settings.cell_texts))
    node_groups = node_groups.join(nodes.select("node", weight.alias("weight")), "node")
    cell_counts = node_groups.groupBy("home").agg(ceil(F.sum("weight")).alias("parts"))
    cell = xxhash64("home", pmod(xxhash64("node"), col("parts")))
    with_cell_counts = join_skewed(node_groups, cell_counts, ["home"], "inner")
    return with_cell_counts.withColumn("cell", cell).drop("weight", "parts")


def _texts(docs: DataFrame, nodes: DataFrame, selected_nodes: DataFrame) -> DataFrame:
    """Return one (``node``, ``copies``, ``text``) row per selected node."""
    lookup = nodes.select("node", "copies", *_ROW_KEY).join(
        selected_nodes, "node", "left_semi"
    )
    lookup = LookupTable(lookup, _ROW_KEY, "candidates")
    possible_matches, _ = lookup.sift(docs.select(doc_id(), digest(), text()))
    texts = join_null_safe(possible_matches, lookup.rows, _ROW_KEY)
    return texts.select("node", "copies", "text").dropDuplicates(["node"])


def _merge_oversized_buckets(oversized: DataFrame) -> DataFrame:
    """Assign one ``home`` key to the nodes of all buckets that overlap the same largest bucket."""
    largest_bucket = F.max("home").alias("home")
    bucket_groups = (
        oversized.join(_assign_primary_buckets(oversized), "node")
        .groupBy("bucket")
        .agg(largest_bucket)
    )
    node_groups = (
        join_skewed(oversized, bucket_groups, ["bucket"], "inner")
        .groupBy("node")
        .agg(largest_bucket)
    )
    return node_groups.withColumn("home", xxhash64("home", lit("crowd")))


def _find_cliques(
    docs: DataFrame,
    nodes: DataFrame,
    oversized: DataFrame,
    settings: SimilarityJoinSettings,
) -> DataFrame:
    """Find a guaranteed clique in each merged bucket group. A group's cells share exemplars."""

    def select_clique_members(cell: pa.Table) -> dict:
        texts = cell["text"].combine_chunks()
        is_exemplar = cell["is_exemplar"].to_numpy()
        lower_bounds = similarity_lower_bounds(
            texts, is_exemplar, settings.shingle_words
        )
        clique = cell.drop_columns("text").filter(
            (lower_bounds >= settings.threshold) & ~is_exemplar
        )
        return {
            "node": clique["node"],
            "copies": clique["copies"],
            "clique": clique["home"],
        }

    members = _assign_cells(_merge_oversized_buckets(oversized), nodes, settings)
    members = materialise(
        members.join(_texts(docs, nodes, oversized), "node"), "crowds"
    )
    hashed_members = members.withColumn("lot", xxhash64("node", lit("exemplar")))
    sampled = hashed_members.groupBy("home", pmod("lot", lit(_NUM_EXEMPLARS)))
    sampled = sampled.agg(min_by("node", "lot").alias("node"))
    exemplars = members.drop("cell").join(sampled, "node", "left_semi")
    exemplars = members.select("home", "cell").distinct().join(exemplars, "home")
    combined = exemplars.withColumn("is_exemplar", lit(True))
    combined = combined.unionByName(members.withColumn("is_exemplar", lit(False)))
    return materialise(
        map_groups(combined, ["cell"], select_clique_members, _CLIQUE_SCHEMA), "cliques"
    )


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each node's count of linked documents in its clique (``links``) and its ``root``."""
    totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("documents"), F.min("node").alias("root")
    )
    links = (col("documents") - col("copies")).alias("links")
    return join_skewed(cliques, totals, ["clique"], "inner").select(
        "node", links, "root"
    )


def _build_tiles(entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Replicate each node once per cell it shares a bucket with, excluding its own clique.

    A clique's cells count as one block, so a bucket's block list does not grow with clique size.
    """
    cell_entries = entries.join(cells, "node")
    blocks = collect_set(coalesce("clique", "cell")).alias("blocks")
    with_blocks = join_skewed(
        cell_entries, cell_entries.groupBy("bucket").agg(blocks), ["bucket"], "inner"
    )
    blocks = array_distinct(flatten(collect_list("blocks"))).alias("blocks")
    clique_cells = (
        cells.dropna(subset="clique")
        .select("clique", "cell")
        .distinct()
        .toDF("block", "part")
    )
    other_cell = coalesce("part", "block")
    return (
        with_blocks.groupBy("node", "cell", "clique")
        .agg(blocks)
        .withColumn("block", explode("blocks"))
        .where(~col("block").eqNullSafe(col("clique")))
        .join(clique_cells, "block", "left")
        .select(
            "node",
            "cell",
            least("cell", other_cell).alias("low_cell"),
            greatest("cell", other_cell).alias("high_cell"),
        )
    )


def _to_matrix(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return (
        texts_to_buffer(column.combine_chunks())[0].view(dtype).reshape(len(column), -1)
    )


def _pruned(tiles: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Prune each tile's candidate pairs and return the nodes that still belong to a pair.

    ``seat`` is the node's index in the tile, and ``partners`` is a bitmap over those indices.
    """
    schedule = build_pruning_schedule(
        settings.threshold, settings.tolerance, settings.hashes
    )
    hash_multipliers = np.random.default_rng(0).integers(
        1 << 64, size=settings.band_rows, dtype=np.uint64
    )

    def prune_tile(tile: pa.Table) -> dict:
        tile = tile.sort_by("node")
        minhashes = _to_matrix(tile["signature"], SIGNATURE_TYPE)
        cells = tile["cell"].to_numpy()
        band_hashes = (
            minhashes.reshape(len(tile), settings.bands, -1) @ hash_multipliers
        )
        low, high = (
            np.flatnonzero(cells == tile[side][0].as_py()) for side in _TILE_KEY
        )
        candidates = band_collision_matrix(band_hashes[low], band_hashes[high])
        is_same_cell = np.array_equal(low, high)
        left, right = np.nonzero(np.triu(candidates, 1) if is_same_cell else candidates)
        left, right = prune_candidate_pairs(
            minhashes, np.stack([low[left], high[right]]), schedule
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[left, right] = True
        paired_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        bitmaps = [
            bitmap.tobytes()
            for bitmap in np.packbits(adjacency[paired_indices], axis=1)
        ]
        key_columns = {
            name: tile[name].to_numpy()[paired_indices] for name in [*_TILE_KEY, "node"]
        }
        return key_columns | {"seat": paired_indices, "partners": bitmaps}

    schema = "low_cell long, high_cell long, node long, seat long, partners binary"
    return map_groups(tiles, _TILE_KEY, prune_tile, schema)


def _verify_candidates(tiles: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    For each tile and linked ``node``, return its linked document count (``links``) and ``root``.
    """

    def verify_tile(tile: pa.Table) -> dict:
        tile = tile.sort_by("seat")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, partner_indices = np.nonzero(
            np.unpackbits(_to_matrix(tile["partners"], np.uint8), axis=1)
        )
        pairs = np.stack(
            [left, np.searchsorted(tile["seat"].to_numpy(), partner_indices)]
        )
        similarities = exact_jaccard_similarities(
            tile["text"].combine_chunks(), pairs, settings.shingle_words
        )
        pairs = pairs[:, similarities >= settings.threshold]
        links = np.bincount(
            pairs.ravel(), copies[pairs[::-1]].ravel(), len(tile)
        ).astype(np.int64)
        roots = nodes[find_component_roots(len(tile), pairs)]
        return {
            "node": nodes[links > 0],
            "links": links[links > 0],
            "root": roots[links > 0],
        }

    return map_groups(tiles, _TILE_KEY, verify_tile, "node long, links long, root long")


def _find_links(
    docs: DataFrame, nodes: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    is_oversized = col("members") > settings.cell_texts
    entries = _find_shared_buckets(nodes, settings)
    entries, oversized_count = materialise_with_metric(
        entries, "buckets", count_if(is_oversized)
    )
    if oversized_count:
        cliques = _find_cliques(docs, nodes, entries.where(is_oversized), settings)
    else:
        cliques = create_small_dataframe(docs.sparkSession, [], _CLIQUE_SCHEMA)

    node_groups = _assign_primary_buckets(entries).join(
        cliques.drop("copies"), "node", "left"
    )
    node_groups = node_groups.withColumn("home", coalesce("clique", xxhash64("home")))
    tiles = _build_tiles(
        entries,
        materialise(_assign_cells(node_groups, nodes, settings).drop("home"), "cells"),
    )
    tiles = tiles.join(nodes.select("node", "signature"), "node")
    tiles = materialise(_pruned(tiles, settings), "tiles")
    verified = _verify_candidates(
        tiles.join(_texts(docs, nodes, tiles), "node"), settings
    )
    return materialise(verified.union(_build_clique_links(cliques)), "links")


def _cluster_documents(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    size = octet_length(text()).alias("size")
    doc_signatures = docs.select(doc_id(), digest(), size, _minhash_signature(settings))
    doc_signatures = materialise(
        doc_signatures.withColumn("node", monotonically_increasing_id()), "signatures"
    )
    nodes = materialise(_build_nodes(doc_signatures), "distinct-texts")
    links = _find_links(docs, nodes, settings)

    roots = connected_components(
        links.select(col("node").alias("a"), col("root").alias("b"))
    )
    clustered_nodes = (
        nodes.join(roots, "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "digest",
            coalesce("root", "node").alias("root"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            "copies",
            struct("no_id", "doc_id", "node").alias("rank"),
        )
    )
    classes = clustered_nodes.groupBy("root").agg(
        F.min("rank").alias("first"), F.sum("copies").alias("class_size")
    )
    classes_by_digest = join_skewed(clustered_nodes, classes, ["root"], "inner")
    return join_skewed(doc_signatures, classes_by_digest, ["digest"], "inner").select(
        *_ROW_KEY,
        col("first.doc_id").alias("class_id"),
        "n_links",
        "class_size",
        (col("node") == col("first.node")).alias("kept"),
    )


def find_similarity_classes(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``class_size`` and ``kept`` for each row.

    Two rows are linked if the Jaccard similarity of their shingle sets is greater than or equal to
    the threshold. Texts are tokenised on ASCII whitespace, with A-Z lowercased. ``n_links`` counts
    all other rows linked to this one, including exact duplicates. A class is a connected component
    identified by its lowest ``doc_id``, and exactly one row with that id is marked ``kept``.

    A text shorter than the shingle size is one shingle, so null, empty and blank texts link only to
    each other. Long texts are never truncated. Repeated rows count as duplicates, and rows that
    only share an id are compared by their own texts. ``class_id`` is null only if every id in the
    class is null. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _cluster_documents(docs, settings).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return the rows that ``find_similarity_classes`` marks ``kept``, with columns unchanged."""
    grouped_duplicates = (
        _cluster_documents(docs, settings).where("class_size > 1").groupBy(*_ROW_KEY)
    )
    duplicate_keys = grouped_duplicates.agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    )
    duplicate_keys = LookupTable(
        duplicate_keys.where("NOT all_stay"), _ROW_KEY, "near-duplicates"
    )
    possible_matches, unmatched = duplicate_keys.sift(
        docs.select(row_struct(), doc_id(), digest())
    )
    deduplicated = join_null_safe(
        possible_matches, duplicate_keys.rows, _ROW_KEY, "left_anti"
    ).union(unmatched)
    keep_one_keys = duplicate_keys.rows.where("one_stays")
    if not keep_one_keys.isEmpty():
        canonical_rows = join_null_safe(
            possible_matches, keep_one_keys, _ROW_KEY, "left_semi"
        ).dropDuplicates(_ROW_KEY)
        deduplicated = deduplicated.union(canonical_rows)
    return unpack_row_struct(deduplicated)
