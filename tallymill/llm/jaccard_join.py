"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so exact duplicates are never compared.
2. Reduce each set to the weighted tokens it shares with other sets, using `shingle_tokens`.
3. Apply prefix filtering: linked sets must share a token in their prefixes (their rarest tokens). Each set is
   replicated to the bucket (``home``) of each prefix token, which amounts to only a few buckets per set.
4. In a skewed bucket, sets close enough to the pivot set are guaranteed to link to each other. They form a
   clique whose results are derived directly, so large groups of near-duplicates need no pairwise comparisons.
5. Split the remaining work into slices. Each pair of slices is a bounded-size tile for `set_skipping`.
6. Compute connected components from the spanning forests that tiles and cliques emit with their link counts.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallymill.llm.batches import groups
from tallymill.llm.corpus import (
    document_key,
    read_corpus,
    cumulative_sums,
    use_small_batches,
)
from tallymill.llm.set_skipping import find_linked_rows
from tallymill.llm.shingle_tokens import find_shared_tokens, iter_shingle_sets
from tallymill.operators.graphs import label_components
from tallymill.operators.joins import lookup_join
from tallymill.session import get_shuffle_partitions
from tallymill.workspace import materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
SETS_PER_SLICE = 1024

_TOKENS_PER_SLICE = 500_000
_TILE_KEY = ["home", "low_slice", "high_slice"]


class JaccardJoin:
    """Self-join linking documents whose shingle sets satisfy ``100 * intersection >= min_percent * union``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank texts have empty sets and are never linked;
    neither are documents with a null id. Duplicate rows count as copies of each other. Texts are never
    truncated, and columns other than ``doc_id`` and ``text`` do not affect matching.

    ``slice_sets`` bounds the work per task and never affects the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        min_percent: int = MIN_JACCARD_PERCENT,
        slice_sets: int = SETS_PER_SLICE,
    ):
        if shingle_words < 1 or slice_sets < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingle_words and slice_sets must be positive, and min_percent from 1 to 100"
            )
        use_small_batches(documents.sparkSession)
        self._documents = documents
        self._percent = min_percent
        self._slice_sets = slice_sets
        self._members = materialize(_members(documents, shingle_words), "members")
        self._sets = (
            self._members.filter(col("set").isNotNull())
            .groupBy("set", "size")
            .agg(count("*").alias("copies"), F.min("key").alias("first"))
        )
        counts = self._members.agg(count("*"), zeroifnull(F.sum("size"))).first()
        tokens = find_shared_tokens(
            documents.filter(col("doc_id").isNotNull()).select("text"),
            shingle_words,
            *counts,
        )
        self._prefixed = materialize(_prefixed(tokens, self._sets, min_percent), "sets")

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles``, ``component_id`` (lowest id in its component) and ``n_links``."""
        labeled_members = self._placed()
        return labeled_members.select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            coalesce("keeper.doc_id", "key.doc_id").alias("component_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def representatives(self) -> DataFrame:
        """Map each document to its ``representative_id``, the lowest id with the same shingle set."""
        duplicate_sets = self._sets.filter(col("copies") > 1).select("set", "first")
        members = lookup_join(self._members, duplicate_sets, ["set"], "left")
        return members.select(
            "key.doc_id",
            coalesce("first.doc_id", "key.doc_id").alias("representative_id"),
        )

    def links(self) -> DataFrame:
        """Return each linked pair of representatives once, as ``low_id``, ``high_id`` and ``similarity``."""
        tiles = _assign_tiles(
            self._prefixed, _find_skewed_buckets(self._prefixed, self._slice_sets)
        )
        return tiles.mapInArrow(
            partial(_find_tile_links, self._percent),
            "low_id long, high_id long, similarity double",
        )

    def deduplicated(self) -> DataFrame:
        """Keep only the row with the lowest id in each connected component, preserving all columns."""
        linked_members = self._placed().filter(col("keeper").isNotNull())
        duplicate_keys = linked_members.groupBy(
            "key", (col("key") == col("keeper")).alias("stays")
        ).count()
        duplicate_keys = materialize(
            duplicate_keys.filter(~col("stays") | (col("count") > 1)), "fates"
        )

        keyed_df = self._documents.select(
            document_key().alias("key"), struct("*").alias("document")
        )
        deduped_df = lookup_join(
            keyed_df, duplicate_keys.select("key"), ["key"], "anti"
        )
        tied_keys = duplicate_keys.filter("stays").select("key")
        if not tied_keys.isEmpty():
            tied_df = lookup_join(keyed_df, tied_keys, ["key"], "semi")
            deduped_df = deduped_df.union(
                tied_df.groupBy("key").agg(min_by("document", to_json("document")))
            )
        return deduped_df.select("document.*")

    def _forests(self) -> DataFrame:
        """Return spanning forest edges from ``set`` to ``root``, each with a partial ``n_links`` count."""
        sets = self._prefixed
        schema = "set long, root long, n_links long"
        skewed_buckets = _find_skewed_buckets(sets, self._slice_sets)
        build_forests = partial(_build_tile_forests, self._percent)
        if skewed_buckets.isEmpty():
            return _assign_tiles(sets, skewed_buckets).mapInArrow(build_forests, schema)
        cliques = materialize(
            _find_cliques(sets, skewed_buckets, self._percent), "cliques"
        )
        sets = lookup_join(sets, cliques.select("set", "root"), ["set"], "left")
        sets = sets.withColumn("clique", coalesce("root", "clique")).drop("root")
        return (
            _assign_tiles(sets, _find_skewed_buckets(sets, self._slice_sets))
            .mapInArrow(build_forests, schema)
            .union(cliques)
        )

    def _placed(self) -> DataFrame:
        """Return all members, adding ``n_links`` and the component's lowest key (``keeper``) to linked ones."""
        forests = materialize(self._forests(), "forests")
        sets = (
            self._sets.join(
                forests.groupBy("set").agg(F.sum("n_links").alias("n_links")),
                "set",
                "left",
            )
            .join(
                label_components(forests, "set", "root").toDF("set", "label"),
                "set",
                "left",
            )
            .withColumn("label", coalesce("label", "set"))
            .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
        )
        linked_sets = sets.filter(col("n_links") > 0).select(
            "set", "label", "first", "n_links"
        )
        linked_sets = materialize(linked_sets, "linked", like=self._members)
        canonical_keys = linked_sets.groupBy("label").agg(
            F.min("first").alias("keeper")
        )
        assignments = lookup_join(linked_sets, canonical_keys, ["label"]).select(
            "set", "keeper", "n_links"
        )
        return lookup_join(
            self._members, materialize(assignments, "outcomes"), ["set"], "left"
        )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate component and link count."""
    return JaccardJoin(
        read_corpus(spark, data_dir, "documents", "doc_id", "text")
    ).components()


def _members(documents: DataFrame, width: int) -> DataFrame:
    @arrow_udf("struct<set: long, size: long>")
    def summarize_sets(texts: pa.Array) -> pa.Array:
        summaries = [
            (set_id, len(shingles))
            for set_id, shingles in iter_shingle_sets(texts, width)
        ]
        return pa.array(summaries, pa.struct({"set": pa.int64(), "size": pa.int64()}))

    summary_df = documents.select(
        document_key().alias("key"), summarize_sets("text").alias("summary")
    )
    can_link = col("key.doc_id").isNotNull() & (col("summary.size") > 0)
    return summary_df.select(
        "key", when(can_link, col("summary.set")).alias("set"), "summary.size"
    )


def _prefixed(tokens: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return sets with enough shared weight to link, with ``tokens``, ``weights`` and prefix buckets (``homes``).

    Each set is initialized as a singleton ``clique``.
    """
    tokens_by_set = tokens.groupBy("set").agg(
        F.sum("weight").alias("shared"),
        collect_list(struct("holders", "token", "home", "weight")).alias("held"),
    )
    slack = col("shared") - ceil(col("size") * percent / 100)
    candidates = (
        tokens_by_set.join(sets, "set")
        .filter(slack >= 0)
        .withColumn("held", sort_array("held"))
    )
    prefix_length = (
        size(
            F.filter(
                cumulative_sums(col("held.weight")),
                lambda cum_weight: cum_weight <= slack,
            )
        )
        + 1
    )
    return candidates.select(
        "set",
        "size",
        "copies",
        "first.doc_id",
        col("set").alias("clique"),
        col("held.token").alias("tokens"),
        col("held.weight").alias("weights"),
        F.slice("held.home", 1, prefix_length).alias("homes"),
    )


def _explode_home_buckets(sets: DataFrame) -> DataFrame:
    return sets.withColumn("home", explode(array_distinct("homes")))


def _find_skewed_buckets(sets: DataFrame, slice_sets: int) -> DataFrame:
    """Return the buckets that exceed the capacity of one slice, with their set counts (``visitors``).

    A bucket's largest clique (``main``) gets ``main_slices`` dedicated slices; the other sets share ``slices``.
    """
    load = F.sum(greatest(size("tokens"), lit(_TOKENS_PER_SLICE // slice_sets))).alias(
        "load"
    )
    by_bucket = (
        _explode_home_buckets(sets)
        .groupBy("home", "clique")
        .agg(count("*").alias("visitors"), load)
        .groupBy("home")
    )
    bucket_stats = by_bucket.agg(
        F.sum("visitors").alias("visitors"),
        F.sum("load").alias("load"),
        max_by("clique", "load").alias("main"),
        ceil(F.max("load") / _TOKENS_PER_SLICE).alias("main_slices"),
        ceil((F.sum("load") - F.max("load")) / _TOKENS_PER_SLICE).alias("slices"),
    )
    return materialize(
        bucket_stats.filter(col("load") > _TOKENS_PER_SLICE).drop("load"),
        "crowded",
        like=sets,
    )


def _find_cliques(
    sets: DataFrame, skewed_buckets: DataFrame, percent: int
) -> DataFrame:
    """Return the sets close to a skewed bucket's pivot, with their clique's ``root`` and intra-clique ``n_links``.

    The pivot ``p`` holds the tokens found in over half the bucket's sets. Two sets overlap by at least
    ``|p & x| + |p & y| - |p|``, so they link if each independently contributes its half of the required overlap.
    """
    bucket_sets = lookup_join(
        _explode_home_buckets(sets), skewed_buckets.select("home", "visitors"), ["home"]
    )
    set_tokens = bucket_sets.select(
        "home",
        "visitors",
        "set",
        "size",
        "copies",
        inline(arrays_zip("tokens", "weights")),
    )
    majority_tokens = (
        set_tokens.groupBy("home", "visitors", "tokens", "weights")
        .count()
        .filter(2 * col("count") > col("visitors"))
    )
    pivots = majority_tokens.select(
        "home",
        "tokens",
        F.sum("weights").over(Window.partitionBy("home")).alias("pivot_size"),
    )
    near_pivot_sets = (
        lookup_join(
            set_tokens, materialize(pivots, "pivots", like=sets), ["home", "tokens"]
        )
        .groupBy("set", "size", "copies", "home", "visitors", "pivot_size")
        .agg(F.sum("weights").alias("overlap"))
        .filter(
            (100 + percent) * (2 * col("overlap") - col("pivot_size"))
            >= 2 * percent * col("size")
        )
    )
    largest_bucket = max_by("home", struct("visitors", "home")).alias("home")
    members = materialize(
        near_pivot_sets.groupBy("set", "copies").agg(largest_bucket),
        "near-pivots",
        like=sets,
    )
    clique_stats = members.groupBy("home").agg(
        F.min("set").alias("root"), F.sum("copies").alias("n_documents")
    )
    n_links = (col("n_documents") - col("copies")).alias("n_links")
    return lookup_join(members, clique_stats, ["home"]).select("set", "root", n_links)


def _assign_tiles(sets: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Replicate each set to its tiles, partitioned by tile and sorted by ascending set size within each tile.

    The main clique's slices are numbered last and are never paired with each other.
    """
    n_slices = coalesce("slices", lit(1))
    in_main = col("clique").eqNullSafe(col("main"))
    slice_id = when(in_main, n_slices + pmod("set", "main_slices")).otherwise(
        pmod("set", n_slices)
    )
    n_tiles = when(in_main, n_slices).otherwise(n_slices + zeroifnull("main_slices"))
    return (
        lookup_join(_explode_home_buckets(sets), skewed_buckets, ["home"], "left")
        .filter(n_tiles > 0)
        .select(
            *sets.columns,
            "home",
            slice_id.alias("slice"),
            explode(sequence(lit(0), n_tiles - 1)).alias("other"),
        )
        .withColumns(
            {
                "low_slice": least("slice", "other"),
                "high_slice": greatest("slice", "other"),
            }
        )
        .repartition(get_shuffle_partitions(sets.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "size", "set")
    )


def _build_tile_forests(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's linked sets, with the lowest set id reachable in the tile and the linked document count."""

    def build_forest(tile: pa.RecordBatch) -> dict[str, np.ndarray]:
        set_ids = tile["set"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = set_ids.copy()
        n_links = np.zeros(len(tile), np.int64)
        for row, neighbors, _ in find_linked_rows(tile, percent):
            n_links[row] += copies[neighbors].sum()
            n_links[neighbors] += copies[row]
            merged_roots = np.unique(np.append(roots[neighbors], roots[row]))
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return {
            "set": set_ids[n_links > 0],
            "root": roots[n_links > 0],
            "n_links": n_links[n_links > 0],
        }

    return _coalesce_batches(
        build_forest(tile) for tile in groups(batches, _TILE_KEY) if len(tile) > 1
    )


def _find_tile_links(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_links(tile: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
        doc_ids = tile["doc_id"].to_numpy().astype(np.int64)
        sizes = tile["size"].to_numpy()
        for row, neighbors, overlaps in find_linked_rows(tile, percent):
            yield {
                "low_id": np.minimum(doc_ids[row], doc_ids[neighbors]),
                "high_id": np.maximum(doc_ids[row], doc_ids[neighbors]),
                "similarity": overlaps / (sizes[row] + sizes[neighbors] - overlaps),
            }

    return _coalesce_batches(
        links for tile in groups(batches, _TILE_KEY) for links in iter_links(tile)
    )


def _coalesce_batches(
    chunks: Iterable[dict[str, np.ndarray]], chunks_per_batch: int = 256
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for chunk in chunks:
        buffer.append(pa.record_batch(chunk))
        if len(buffer) == chunks_per_batch:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
