"""Exact Jaccard self-join on word shingles, returning near-duplicate groups or scored pairs.

Similar documents are found by T-occurrence search (`overlap_search`). Spark co-locates every pair that could
reach the required overlap in a bounded *block*, which one task indexes and searches:

1. Prefix filtering: with shingles ordered rarest first, two similar sets must share several leading shingles
   (Wang, Li and Feng, 2012). Only those are indexed corpus-wide, and only for one document per distinct set.
2. A posting list's *anchor* is its smallest id. Lists with the same anchor form a *cell*; similar pairs share one.
3. Small cells are assigned to blocks whole. Large cells are split into overlapping random parts, which connect
   mutually similar documents. Those outside the cell's largest component are then compared with the whole cell,
   part by part.

Posting lists and cells are never truncated, so no match is lost. Shingles are compared by 58-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.components import connected_components
from frostline.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    compute_num_partitions,
)
from frostline.llm.learning import count_over_corpus
from frostline.llm.overlap_search import (
    compute_min_overlap,
    cluster_similar_sets,
    find_similar_sets,
)
from frostline.llm.scratch import (
    TableSaver,
    get_table_stats,
    save_table,
    scratch_tables,
    with_broadcast_hint_if_small,
)
from frostline.llm.text import (
    ODD_MULTIPLIER,
    iter_bounded_slices,
    hash_words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

_WORD_COUNTERS = 1 << 22
_LEVEL_BITS = 6
# A document's weight is its shingle count plus this overhead, which also bounds the number of documents per block.
_DOCUMENT_WEIGHT = 200
_MIN_DOCUMENTS_PER_PART = 8
_LINKABLE = "doc_id IS NOT NULL AND n_shingles > 0"
_MEETING_OF_PARTS = (
    "xxhash64(anchor, least(part, other), greatest(part, other)) AS meeting"
)
_MATCH = np.dtype(
    [("first", np.int32), ("second", np.int32), ("similarity", np.float64)]
)


@dataclass(frozen=True)
class JoinSettings:
    """Shingle width and minimum Jaccard similarity (inclusive) for a match. `block_shingles` only affects task size."""

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"shingles need a word, and the threshold must be in (0, 1]: {self}"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point representation error."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shared_in_prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many shingles in each set's prefix are guaranteed to be shared with any similar set."""
        overlap = compute_min_overlap(self.share, sizes)
        return np.minimum(overlap, 1 + (sizes - overlap) // 4)


class SimilarPairs(NamedTuple):
    """Matching pairs of distinct shingle sets, and the documents that each set represents."""

    pairs: DataFrame
    members: DataFrame


def build_shingle_sets(
    texts: pa.Array, width: int, levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes in one flat array, and the size of each set.

    If word frequency `levels` are given, each hash's high bits hold the level of the shingle's rarest word.
    """
    words = split_words(texts, fold_case=True)
    hashes = hash_words(words)
    n_words = np.diff(words.offsets)
    # Pad between texts so that a text with fewer than `width` words produces a single, padded shingle.
    padded_offsets = lengths_to_offsets(n_words + width - 1)
    word_positions = concat_ranges(padded_offsets[:-1], n_words)
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(padded_offsets[:-1], n_windows)

    def reduce_windows(
        values: np.ndarray, padding: int, combine: np.ufunc
    ) -> np.ndarray:
        padded = np.full(padded_offsets[-1] + width, padding, values.dtype)
        padded[word_positions] = values
        result = padded[: padded_offsets[-1]]
        for shift in range(1, width):
            result = combine(result, padded[shift : padded_offsets[-1] + shift])
        return result[starts]

    shingles = (
        mix64(reduce_windows(hashes, 0, lambda acc, word: acc * ODD_MULTIPLIER + word))
        >> _LEVEL_BITS
    )
    if levels is not None:
        min_levels = reduce_windows(
            levels.take((hashes % len(levels)).view(np.int64)), 255, np.minimum
        )
        shingles |= min_levels.astype(np.uint64) << (64 - _LEVEL_BITS)

    offsets = lengths_to_offsets(n_windows)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])


def _compute_word_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Return log2 of hashed word counts. They only order shingles, so collisions affect speed but not results."""

    def count_words(text_batch: pa.Array, counters: np.ndarray) -> None:
        np.add.at(
            counters,
            (hash_words(split_words(text_batch, fold_case=True)) % len(counters)).view(
                np.int64
            ),
            1,
        )

    return np.log2(
        count_over_corpus(texts, (_WORD_COUNTERS,), count_words) + 1, dtype=np.float32
    ).astype(np.uint8)


def _build_shingle_profiles(
    texts: DataFrame, settings: JoinSettings, levels: Broadcast
) -> DataFrame:
    """Compute each row's shingle set size, digest, `prefix`, and the minimum prefix overlap for a match."""

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_bounded_slices(batch["text"])
        ):
            shingles, sizes = build_shingle_sets(
                chunk["text"], settings.shingle_words, levels.value
            )
            offsets, min_overlap = lengths_to_offsets(sizes), compute_min_overlap(
                settings.share, sizes
            )
            prefix_lengths = sizes - min_overlap + settings.shared_in_prefix(sizes)
            prefixes = shingles[concat_ranges(offsets[:-1], prefix_lengths)].view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(hashes)
                        for hashes in np.split(shingles, offsets[1:-1])
                    ],
                    "prefix": pa.ListArray.from_arrays(
                        lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
                    ),
                    "min_shared": settings.shared_in_prefix(min_overlap),
                }
            )

    return texts.mapInArrow(
        build_profiles,
        "doc_id long, n_shingles long, digest binary, prefix array<long>, min_shared long",
    )


def _find_duplicate_sets(profiles: DataFrame, save: TableSaver) -> DataFrame:
    """Return `digest`, `doc_id` and `original` for documents whose shingle set duplicates that of a smaller id."""
    originals = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicate_digests = with_broadcast_hint_if_small(
        save(originals.filter("original < last").drop("last"))
    )
    return save(
        profiles.select("digest", "doc_id")
        .join(duplicate_digests, "digest")
        .filter("doc_id != original")
    )


def _assign_cell_members(profiles: DataFrame, save: TableSaver) -> DataFrame:
    """Return cell memberships (`anchor`, `doc_id`, `weight`) for documents that pass the prefix filter."""
    postings = profiles.select("doc_id", F.explode("prefix").alias("shingle"))
    posting_stats = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("anchor"), F.count("*").alias("length")
    )
    hits = postings.join(
        save(posting_stats.filter("length > 1").drop("length")).hint("shuffle_hash"),
        "shingle",
    )
    overlaps = hits.groupBy("doc_id").agg(
        F.count("*").alias("n_shared"), F.collect_set("anchor").alias("anchors")
    )
    doc_stats = profiles.groupBy("doc_id").agg(
        F.min("min_shared").alias("min_shared"),
        (F.max("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        (F.count("*") > 1).alias("repeated"),
    )
    candidates = overlaps.join(doc_stats, "doc_id").filter("n_shared >= min_shared")
    members = candidates.select(
        F.explode("anchors").alias("anchor"), "doc_id", "weight", "repeated"
    )
    return save(members, has_repeats=F.bool_or("repeated"))


def _part_count_sql(weight: str, member_count: str, part_weight: int) -> str:
    return f"least(ceil(({weight}) / {part_weight}), ceil(({member_count}) / {_MIN_DOCUMENTS_PER_PART}))"


def _compute_cell_part_counts(members: DataFrame, part_weight: int) -> DataFrame:
    """Return `anchor` and `n_parts` for each cell with more than one member."""
    n_parts = F.expr(_part_count_sql("sum(weight)", "count(*)", part_weight)).alias(
        "n_parts"
    )
    return (
        members.groupBy("anchor")
        .agg(n_parts, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )


def _assign_overlapping_parts(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Assign each member to two random parts of its cell, which coincide if the cell is small."""
    parts_sql = "array_distinct(transform(array(1, 2), draw -> pmod(xxhash64(doc_id, anchor, draw), n_parts)))"
    assignments = members.join(
        with_broadcast_hint_if_small(cells), "anchor"
    ).withColumn("part", F.explode(F.expr(parts_sql)))
    return assignments.selectExpr(
        "doc_id", "doc_id AS label", "weight", "xxhash64(anchor, part) AS meeting"
    )


def _assign_remaining_comparisons(
    members: DataFrame, groups: DataFrame, part_weight: int, save: TableSaver
) -> DataFrame:
    """Assign blocking keys so that members outside a cell's largest component are compared with the whole cell."""
    labelled = save(
        members.join(groups, "doc_id", "left").withColumn(
            "label", F.coalesce("component_id", "doc_id")
        )
    )
    sizes = labelled.groupBy("anchor", "label").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n")
    )
    totals = sizes.groupBy("anchor").agg(
        F.max(F.struct("weight", "n", "label")).alias("main"),
        F.sum("weight").alias("weight"),
        F.sum("n").alias("n"),
    )
    cells = totals.filter("n > main.n").selectExpr(
        "anchor",
        "main.label AS main_label",
        f"{_part_count_sql('weight - main.weight', 'n - main.n', part_weight)} AS stray_parts",
        f"{_part_count_sql('main.weight', 'main.n', part_weight)} AS main_parts",
    )
    part_sql = "IF(label = main_label, stray_parts + pmod(hash(doc_id), main_parts), pmod(hash(doc_id), stray_parts))"
    other_sql = (
        "explode(sequence(0, stray_parts + IF(label = main_label, 0, main_parts) - 1))"
    )
    assignments = labelled.join(
        with_broadcast_hint_if_small(save(cells)), "anchor"
    ).selectExpr("*", f"{part_sql} AS part", f"{other_sql} AS other")
    return assignments.selectExpr("doc_id", "label", "weight", _MEETING_OF_PARTS)


def _assign_all_comparisons(
    members: DataFrame, part_weight: int, save: TableSaver
) -> DataFrame:
    """Assign blocking keys so that each part of a cell is compared with itself and every other part."""
    assignments = members.join(
        with_broadcast_hint_if_small(
            save(_compute_cell_part_counts(members, part_weight))
        ),
        "anchor",
    ).selectExpr(
        "*",
        "pmod(hash(doc_id), n_parts) AS part",
        "explode(sequence(0, n_parts - 1)) AS other",
    )
    return assignments.selectExpr(
        "doc_id", "doc_id AS label", "weight", _MEETING_OF_PARTS
    )


def _build_block_shingle_sets(
    block: pa.Table, settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's shingles in one flat array, and each text's offset into it."""
    documents = block["text"].combine_chunks()
    sets = (
        build_shingle_sets(documents[rows], settings.shingle_words)
        for rows in iter_bounded_slices(documents)
    )
    shingles, sizes = map(np.concatenate, zip(*sets, strict=True))
    return shingles, lengths_to_offsets(sizes)


def _search_blocks(
    seats: DataFrame,
    texts: DataFrame,
    settings: JoinSettings,
    search_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition labelled texts by their blocking key (`meeting` in `seats`) and apply `search_fn` to each block."""
    n_blocks = compute_num_partitions(
        seats.sparkSession, get_table_stats(seats)["weight"], settings.block_shingles
    )
    blocks = seats.selectExpr(
        "doc_id", "label", f"int(pmod(meeting, {n_blocks})) AS block"
    ).distinct()
    block_texts = texts.join(
        broadcast_if_small(blocks, get_table_stats(seats)["n_rows"]), "doc_id"
    ).select("block", "label", "text")
    return (
        block_texts.repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(search_fn, schema)
    )


def _search(seats: DataFrame, texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return enough edges (`a`, `b`) between labels to connect all similar documents that share a block."""

    def find_edges(block: pa.Table) -> pa.Table:
        labels = block["label"].to_numpy()
        new_labels = cluster_similar_sets(
            *_build_block_shingle_sets(block, settings), labels, settings.share
        )
        return pa.table(
            {"a": labels[labels != new_labels], "b": new_labels[labels != new_labels]}
        )

    return _search_blocks(seats, texts, settings, find_edges, "a long, b long")


def _score_candidate_pairs(
    seats: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Score all pairs of similar documents that share a block, deduplicating across blocks."""

    def score_block(block: pa.Table) -> pa.Table:
        matches = np.fromiter(
            find_similar_sets(
                *_build_block_shingle_sets(block, settings), settings.share
            ),
            _MATCH,
        )
        min_ids, max_ids = np.sort(
            block["label"].to_numpy()[np.stack([matches["first"], matches["second"]])],
            axis=0,
        )
        return pa.table(
            {
                "doc_id": min_ids,
                "other_id": max_ids,
                "similarity": matches["similarity"],
            }
        )

    pairs = _search_blocks(
        seats,
        texts,
        settings,
        score_block,
        "doc_id long, other_id long, similarity double",
    )
    return (
        pairs.filter("doc_id < other_id")
        .groupBy("doc_id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def _groups(
    texts: DataFrame, profiles: DataFrame, settings: JoinSettings, save: TableSaver
) -> DataFrame:
    duplicates = _find_duplicate_sets(profiles, save)
    members = _assign_cell_members(
        profiles.join(
            with_broadcast_hint_if_small(duplicates), ["digest", "doc_id"], "left_anti"
        ),
        save,
    )
    cells = save(
        _compute_cell_part_counts(members, settings.block_shingles // 64 + 1),
        n_cut=F.expr("count_if(n_parts > 1)"),
    )

    assignments = save(
        _assign_overlapping_parts(members, cells),
        weight=F.expr("coalesce(sum(weight), 0)"),
    )
    candidate_texts = texts.join(
        with_broadcast_hint_if_small(assignments), "doc_id", "left_semi"
    )
    candidate_texts = save(
        candidate_texts.distinct()
        if get_table_stats(members)["has_repeats"]
        else candidate_texts
    )
    groups = connected_components(
        _search(assignments, candidate_texts, settings).union(
            duplicates.drop("digest")
        ),
        save,
    )
    if not get_table_stats(cells)["n_cut"]:
        return groups

    split_cell_members = members.join(
        with_broadcast_hint_if_small(cells).filter("n_parts > 1"), "anchor", "left_semi"
    )
    assignments = save(
        _assign_remaining_comparisons(
            split_cell_members, groups, settings.block_shingles // 4 + 1, save
        ),
        weight=F.sum("weight"),
    )
    if not get_table_stats(assignments)["n_rows"]:
        return groups
    return connected_components(
        _search(assignments, candidate_texts, settings).union(groups), save
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width gives one
    shingle. Null texts and texts without words have no shingles and match nothing. The threshold is inclusive.
    Rows with the same `doc_id` count as one document, with the matches of all its texts. Rows with a null id
    match nothing and have no component. Other columns are ignored. Empty input gives an empty result.
    """
    texts = select_id_and_text(docs)
    levels = docs.sparkSession.sparkContext.broadcast(
        _compute_word_frequency_levels(texts)
    )
    with scratch_tables(docs.sparkSession) as save:
        profiles = save(_build_shingle_profiles(texts, settings, levels))
        groups = _groups(texts, profiles.filter(_LINKABLE), settings, save)
        labelled = profiles.join(groups, "doc_id", "left")
        return save_table(
            labelled.selectExpr(
                "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
            )
        )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Return every matching pair with its exact similarity, for reviewing groups or tuning the threshold.

    `members` maps each row's `doc_id` to its `representative`: the smallest id with the same non-empty shingle
    set, or else its own id. `pairs` has `doc_id`, the larger `other_id` and `similarity` for each matching pair
    of representatives, so duplicate sets add no pairs. Edge cases follow `find_near_duplicate_groups`, and an id
    with several texts gets their maximum similarity. Mutually similar texts produce quadratically many pairs,
    which are all returned; `find_near_duplicate_groups` finds their group without that cost.
    """
    texts = select_id_and_text(docs)
    levels = docs.sparkSession.sparkContext.broadcast(
        _compute_word_frequency_levels(texts)
    )
    with scratch_tables(docs.sparkSession) as save:
        profiles = save(_build_shingle_profiles(texts, settings, levels))
        valid_profiles = profiles.filter(_LINKABLE)
        duplicates = with_broadcast_hint_if_small(
            _find_duplicate_sets(valid_profiles, save)
        )
        members = _assign_cell_members(
            valid_profiles.join(duplicates, ["digest", "doc_id"], "left_anti"), save
        )
        comparisons = _assign_all_comparisons(
            members, settings.block_shingles // 4 + 1, save
        )
        assignments = save(comparisons, weight=F.expr("coalesce(sum(weight), 0)"))
        with_originals = profiles.join(
            duplicates.distinct(), ["digest", "doc_id"], "left"
        )
        return SimilarPairs(
            save_table(_score_candidate_pairs(assignments, texts, settings)),
            save_table(
                with_originals.selectExpr(
                    "doc_id", "coalesce(original, doc_id) AS representative"
                )
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep each group's smallest id, deduplicated on id and text, and all null-id rows. Values are unchanged."""
    groups = find_near_duplicate_groups(docs, settings).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")
    ).count()
    affected_ids = save_table(
        id_counts.filter("NOT stays OR count > 1"), n_repeated=F.count_if("stays")
    )
    unaffected_docs = docs.join(
        with_broadcast_hint_if_small(affected_ids), "doc_id", "left_anti"
    )
    if not get_table_stats(affected_ids)["n_repeated"]:
        return unaffected_docs
    deduped_docs = docs.join(
        with_broadcast_hint_if_small(affected_ids).filter("stays"),
        "doc_id",
        "left_semi",
    ).dropDuplicates(["doc_id", "text"])
    return unaffected_docs.unionByName(deduped_docs)
