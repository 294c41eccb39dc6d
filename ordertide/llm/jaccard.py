"""Exact Jaccard self-join on word shingles, and clustering of the resulting near duplicates.

1. Compute each shingle's document frequency, and prune documents with too few shared shingles to match any other.
2. Collapse documents with identical shingle sets into one node. Matching nodes must share one of their rarest shingles
   (prefix filtering), so each node is assigned only to those shingles' blocking keys (`homes`). Common phrases and
   boilerplate therefore generate no candidates.
3. Within each candidate group (`meeting`), index the shingles and run each node as a T-occurrence query (`divide_skip`)
   for the required overlap. Groups too large for one task are split into tiles.
4. Each tile emits a spanning forest and link counts rather than all pairs. Connected components merges the forests.

Shingles are compared by 64-bit hashes.
"""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ordertide.llm.arrays import distinct, scramble, window_hashes
from ordertide.llm.census import SharedFingerprints, map_with_fingerprint_counts
from ordertide.llm.corpus import (
    DOC_KEY,
    MAX_ID,
    annotate,
    document_key,
    select_keyed_texts,
    stored,
    temp_column_name,
)
from ordertide.llm.divide_skip import InvertedIndex
from ordertide.llm.texts import (
    TextBytes,
    WordSpans,
    rebatch_by_size,
    elements,
    to_numpy_columns,
    split_by_bounds,
)
from ordertide.operators.components import connected_components
from ordertide.sources.scratch import materialize

TILE_SHINGLES = 1_000_000
_NODES_PER_SLICE = 1000
_PROFILE_SCHEMA = "id long, variant long, n_shingles long, digest binary, shingles binary, homes array<long>"
_LINK_SCHEMA = "meeting long, node long, other long, n_links long"


def link_near_duplicates(
    docs: DataFrame,
    min_similarity: float = 0.75,
    shingle_words: int = 5,
    *,
    count_links: bool = True,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `min_similarity`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words` yields one shingle;
    a null or blank text has no shingles and no links. Adds `n_shingles`, `component_id` (the minimum id in the
    document's connected component; null if no member has an id) and `n_links`, the number of other documents it is
    directly linked to. Duplicate rows count as one document, not as a link.

    Counting links requires comparing all distinct texts in a near-duplicate group. With `count_links=False`, `n_links`
    is omitted, and members of a large group that match its most representative text are not compared further.
    `tile_shingles` limits the index size per task. Neither option affects the components.
    """
    components_df = _find_connected_components(
        select_keyed_texts(docs),
        _parse_threshold(min_similarity),
        shingle_words,
        count_links,
        tile_shingles,
    )

    def build_output_columns(document: Column) -> dict[str, Column]:
        component_id = nullif(document["first"]["id"], lit(MAX_ID))
        columns = {"n_shingles": document["n_shingles"], "component_id": component_id}
        return columns | ({"n_links": document["n_links"]} if count_links else {})

    return annotate(docs, components_df, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame, min_similarity: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each `link_near_duplicates` component, with its columns unchanged.

    Duplicate rows are reduced to one. Null and blank texts match nothing, so each is kept once per id.
    """
    components_df = _find_connected_components(
        select_keyed_texts(docs),
        _parse_threshold(min_similarity),
        shingle_words,
        False,
        TILE_SHINGLES,
    )
    join_keys = {temp_column_name(): value for value in document_key().values()}
    canonical_df = (
        components_df.filter(col("first") == struct(*DOC_KEY))
        .select(*DOC_KEY)
        .toDF(*join_keys)
    )
    return (
        docs.withColumns(join_keys)
        .join(canonical_df, list(join_keys), "left_semi")
        .dropDuplicates(list(join_keys))
        .drop(*join_keys)
    )


def _parse_threshold(min_similarity: float) -> Fraction:
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    return threshold


@stored
def _find_connected_components(
    texts: DataFrame,
    threshold: Fraction,
    width: int,
    count_links: bool,
    tile_shingles: int,
) -> DataFrame:
    """Return each document's `n_shingles`, its component's minimum document key (`first`), and `n_links` if counted."""
    profile_fn = partial(_build_profiles, width=width, threshold=threshold)
    profiles_df = map_with_fingerprint_counts(
        texts, partial(_shingle_sets, width=width), profile_fn, _PROFILE_SCHEMA
    )
    profiles_df = materialize(
        profiles_df.withColumn("node", monotonically_increasing_id())
    )
    profile_aggs = (
        first(name).alias(name) for name in ("n_shingles", "shingles", "homes")
    )
    nodes = materialize(
        profiles_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min(struct(*DOC_KEY)).alias("first"),
            F.count("*").alias("copies"),
            *profile_aggs,
        )
    )

    members = _assign_candidate_groups(nodes, tile_shingles)
    search = partial(
        _search_candidate_groups,
        nodes=nodes,
        threshold=threshold,
        tile_shingles=tile_shingles,
    )
    if count_links or members.filter("n_slices > 1").isEmpty():
        links_df = search(members.withColumn("asks", lit(True)))
    else:
        hubs_df = (
            members.filter("n_slices > 1")
            .groupBy("meeting")
            .agg(max_by("node", "shared_share").alias("hub"))
        )
        hub_links_df = search(
            members.join(materialize(hubs_df), "meeting").withColumn(
                "asks", col("node") == col("hub")
            )
        )
        matched_df = hub_links_df.select(
            "meeting", "node", lit(False).alias("asks")
        ).distinct()
        links_df = hub_links_df.union(
            search(
                members.join(matched_df, ["meeting", "node"], "left").fillna(
                    {"asks": True}
                )
            )
        )

    components_df = nodes.drop("shingles", "homes").join(
        connected_components(links_df.select("node", "other")), "node", "left"
    )
    components_df = materialize(
        components_df.withColumn("component", coalesce("component", "node"))
    )
    canonical_df = materialize(
        components_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    node_results_df = (
        components_df.drop("first")
        .join(canonical_df, "component")
        .join(
            links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .select(
            "digest",
            "first",
            (col("copies") - 1 + zeroifnull("n_links")).alias("n_links"),
        )
    )
    documents_df = profiles_df.select(*DOC_KEY, "n_shingles", "digest")
    singletons_df = documents_df.filter("digest IS NULL").withColumns(
        {"first": struct(*DOC_KEY), "n_links": lit(0)}
    )
    return (
        documents_df.join(materialize(node_results_df), "digest")
        .unionByName(singletons_df)
        .drop("digest")
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = WordSpans(pc.ascii_lower(texts))
    # Zero-pad each text so that the single shingle of a short text does not include words from the next.
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    shingles = scramble(window_hashes(padded_hashes, width))
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def _required_overlap(n_shingles: int, threshold: Fraction) -> int:
    return -(-n_shingles * threshold.numerator // threshold.denominator)


def _build_profiles(
    block: pa.Table, census: SharedFingerprints, width: int, threshold: Fraction
) -> pa.Table:
    """Compute each document's shingle count and, unless pruned, its set digest, shared shingles and blocking keys."""
    sizes = []
    digests = []
    shared_shingles = []
    prefix_keys = []
    for batch in rebatch_by_size(block.to_batches()):
        for shingles in _shingle_sets(batch["text"], width):
            shared_indices, doc_freqs, blocking_keys = census.look_up(shingles)
            prefix_len = (
                len(shared_indices)
                - max(_required_overlap(len(shingles), threshold), 1)
                + 1
            )
            sizes.append(len(shingles))
            digests.append(
                hashlib.blake2b(shingles, digest_size=16).digest()
                if prefix_len > 0
                else None
            )
            shared_shingles.append(
                shingles[shared_indices].tobytes() if prefix_len > 0 else None
            )
            prefix_keys.append(
                distinct(
                    blocking_keys[np.argsort(doc_freqs, kind="stable")[:prefix_len]]
                )
                if prefix_len > 0
                else None
            )
    return pa.table(
        {
            "id": block["id"],
            "variant": block["variant"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.array(shared_shingles, pa.binary()),
            "homes": pa.array(prefix_keys, pa.list_(pa.int64())),
        }
    )


def _assign_candidate_groups(nodes: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per node and candidate group (`meeting`), with its `earlier` groups and the group's `n_slices`.

    Each blocking key is mapped to the minimum key across the nodes that share it. This merges the many keys of a
    near-duplicate cluster into one candidate group, so its texts are shuffled only once.
    """
    shared_ratio = (octet_length("shingles") / col("n_shingles")).alias("shared_share")
    key_columns = array_min("homes").alias("least"), explode("homes").alias("home")
    node_keys_df = nodes.select("node", "n_shingles", shared_ratio, *key_columns)
    key_to_group_df = materialize(
        node_keys_df.groupBy("home").agg(F.min("least").alias("meeting"))
    )
    members = materialize(
        node_keys_df.join(key_to_group_df, "home")
        .groupBy("node", "n_shingles", "shared_share")
        .agg(sort_array(collect_set("meeting")).alias("earlier"))
        .select("*", posexplode("earlier").alias("place", "meeting"))
        .withColumn("earlier", F.slice("earlier", 1, col("place")))
    )
    return materialize(
        members.join(_slice_counts(members, tile_shingles, "n_slices"), "meeting")
    )


def _slice_counts(members: DataFrame, tile_shingles: int, output_col: str) -> DataFrame:
    required_slices = greatest(
        F.sum("n_shingles") / tile_shingles, F.count("*") / _NODES_PER_SLICE
    )
    n_slices = least(ceil(required_slices), F.count("*"))
    return materialize(members.groupBy("meeting").agg(n_slices.alias(output_col)))


def _search_candidate_groups(
    members: DataFrame, nodes: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Query each member flagged by `asks` against its whole candidate group, with one tile per pair of slices."""
    sliced_df = members.join(
        _slice_counts(members.filter("asks"), tile_shingles, "n_query_slices"),
        "meeting",
    )
    node_query_slice, node_index_slice = (
        pmod(xxhash64("node"), count_col)
        for count_col in ("n_query_slices", "n_slices")
    )

    def make_tile_key(query_slice: Column, index_slice: Column) -> Column:
        return struct(
            query_slice.alias("query_slice"), index_slice.alias("index_slice")
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold)

    index_tiles = transform(
        sequence(lit(0), col("n_query_slices") - 1),
        lambda i: make_tile_key(i, node_index_slice),
    )
    query_tiles = transform(
        sequence(lit(0), col("n_slices") - 1),
        lambda i: make_tile_key(node_query_slice, i),
    )
    tiles = when(col("asks"), array_union(index_tiles, query_tiles)).otherwise(
        index_tiles
    )
    return materialize(
        sliced_df.join(nodes.select("node", "copies", "shingles"), "node")
        .select("*", inline(tiles))
        .withColumn("is_query", col("asks") & (col("query_slice") == node_query_slice))
        .withColumn("is_indexed", col("index_slice") == node_index_slice)
        .groupBy("meeting", "query_slice", "index_slice")
        .applyInArrow(search_tile, _LINK_SCHEMA)
    )


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked node with its component representative (`other`) and its link count within this tile.

    Two nodes may share several candidate groups. Their link is counted only in the first.
    """
    nodes, sizes, copies, is_query, is_indexed = to_numpy_columns(
        tile, "node", "n_shingles", "copies", "is_query", "is_indexed"
    )
    shingle_bytes = TextBytes(tile["shingles"].combine_chunks())
    shingle_sets = split_by_bounds(
        shingle_bytes.data.view(np.uint64), shingle_bytes.bounds // 8
    )
    parent_rows, earlier_groups = elements(tile["earlier"].combine_chunks())
    earlier_groups = earlier_groups.to_numpy()
    indexed_rows = np.flatnonzero(is_indexed)
    component = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    if len(indexed_rows) and len(nodes) > 1:
        index = InvertedIndex([shingle_sets[i] for i in indexed_rows])
        for query in np.flatnonzero(is_query):
            candidates, overlaps = index.search(
                shingle_sets[query], _required_overlap(int(sizes[query]), threshold)
            )
            candidates = indexed_rows[candidates]
            union_sizes = sizes[query] + sizes[candidates] - overlaps
            matches = candidates[
                (overlaps * threshold.denominator >= union_sizes * threshold.numerator)
                & (candidates != query)
            ]
            if (component[matches] != component[query]).any():
                component[np.isin(component, component[matches])] = component[query]
            if len(query_earlier_groups := earlier_groups[parent_rows == query]):
                matches = np.setdiff1d(
                    matches, parent_rows[np.isin(earlier_groups, query_earlier_groups)]
                )
            n_links[query] = copies[matches].sum()
    is_linked = np.bincount(component)[component] > 1
    columns = {
        "meeting": tile["meeting"],
        "node": nodes,
        "other": nodes[component],
        "n_links": n_links,
    }
    return pa.table(columns).filter(is_linked)
