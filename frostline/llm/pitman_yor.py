"""A hierarchical Pitman-Yor bigram language model (Teh, 2006), fitted by Gibbs sampling on the whole corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow
it. Every table serves one word (its dish) and sends one customer to a parent restaurant shared by all contexts.
The parent's base distribution is uniform over the vocabulary plus one out-of-vocabulary (OOV) word.

Each sweep has two stages, both parallel over hash ranges. Word partitions sample the parent's table counts, then
draw the parent's word weights and one gamma variable per context. Given these, all dishes are independent, and
bigram partitions sample their own table counts. Predictive probabilities are averaged over the retained samples.

Words and bigrams are aggregated map-side before the shuffle, so a hot key costs one record per task. Words are
identified by 64-bit hashes. Nothing that grows with the vocabulary is broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.frames import (
    select_id_and_text,
    compute_num_partitions,
    count_text_bytes,
)
from frostline.llm.hashed_keys import factorize_keys, find_run_starts, sort_with_indices
from frostline.llm.parcels import (
    MESSAGE_SCHEMA,
    PartitionInbox,
    deliver,
    partition_records,
)
from frostline.llm.scratch import get_table_stats, save_table, scratch_tables
from frostline.llm.seating import sample_table_counts
from frostline.llm.text import (
    ODD_MULTIPLIER,
    iter_bounded_slices,
    hash_words,
    mix64,
    lengths_to_offsets,
    split_words,
)

SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
# The end-of-sequence (EOS) token, also used as the context of a text's first word.
BOUNDARY = np.uint64(1)

_TEXT_BYTES_PER_TASK = 10 << 20
_MIN_RANGES = 32
# Words and repeated bigrams are the smaller part of a range, so tasks that process only those handle several ranges.
_RANGES_PER_LIGHT_TASK = 3
# Hash text in chunks small enough for the intermediate arrays to stay in the CPU cache.
_TEXT_BYTES_AT_ONCE = 1 << 18

_KEY = np.dtype("<u8")
_PAIR = np.dtype([("context", _KEY), ("dish", _KEY), ("count", "<i8")])
# Per-word counts: occurrences, tables in its restaurant, and tables serving it across all context restaurants.
_TALLY = np.dtype(
    [("key", _KEY), ("count", "<i8"), ("tables", "<i8"), ("served", "<i8")]
)
_WORD_WEIGHTS = np.dtype([("as_context", "<f4"), ("as_dish", "<f4")])


@dataclass(frozen=True)
class PitmanYorSettings:
    """Discount and strength of the context and parent restaurants, and the number of burn-in and retained sweeps."""

    discount: float = 0.85
    strength: float = 20.0
    parent_discount: float = 0.6
    parent_strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        is_valid_prior = (
            0 < self.discount < 1
            and 0 < self.parent_discount < 1
            and min(self.strength, self.parent_strength) > 0
        )
        if not is_valid_prior or self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                f"discounts must be in (0, 1), and strengths and samples positive: {self}"
            )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model: counts and Gibbs samples in `parcels` over `n_ranges` hash ranges, and parent totals per sample."""

    settings: PitmanYorSettings
    parcels: DataFrame
    n_ranges: int
    n_tokens: int
    n_words: int
    parent_customers: tuple[int, ...]
    parent_tables: tuple[int, ...]


def _build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes with `BOUNDARY` appended to each text, and the token count per text."""
    tokens, counts = [], []
    for rows in iter_bounded_slices(texts, _TEXT_BYTES_AT_ONCE):
        words = split_words(texts[rows], fold_case=True)
        tokens.append(np.insert(hash_words(words), words.offsets[1:], BOUNDARY))
        counts.append(np.diff(words.offsets) + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def _hash_bigrams(contexts: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    return mix64(contexts * ODD_MULTIPLIER + next_words)


def _sum_by_index(places: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(places, counts, size).astype(np.int64)


def _factorize_words(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words sorted by key, and the indices of each bigram's context and next word among them."""
    words, indices = factorize_keys(
        np.concatenate([bigrams["context"], bigrams["dish"]])
    )
    return words, indices[: len(bigrams)], indices[len(bigrams) :]


def _aggregate_word_counts(
    words: np.ndarray,
    context_idx: np.ndarray,
    word_idx: np.ndarray,
    counts: np.ndarray,
    table_counts: np.ndarray,
) -> np.ndarray:
    sum_by_word = partial(_sum_by_index, size=len(words))
    return _build_records(
        _TALLY,
        words,
        sum_by_word(word_idx, counts),
        sum_by_word(context_idx, table_counts),
        sum_by_word(word_idx, table_counts),
    )


def _count_bigrams(
    n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_bounded_slices(batch["text"], _TEXT_BYTES_PER_TASK):
            tokens = hash_tokens(batch["text"][rows])[0]
            keys, order = sort_with_indices(_hash_bigrams(np.roll(tokens, 1), tokens))
            starts = find_run_starts(keys)
            first_idx = order[starts]
            bigrams = _build_records(
                _PAIR,
                tokens[first_idx - 1],
                tokens[first_idx],
                np.diff(starts, append=len(keys)),
            )
            yield from partition_records(
                "pairs", bigrams, keys[starts], n_ranges
            ).to_batches()


def _reduce_bigram_counts(n_ranges: int, inbox: PartitionInbox) -> Iterator[pa.Table]:
    """Merge partial bigram counts. Singletons always have one table, so only repeated bigrams are resampled."""
    partial_counts = inbox.records("pairs", _PAIR)
    keys, order = sort_with_indices(
        _hash_bigrams(partial_counts["context"], partial_counts["dish"])
    )
    starts = find_run_starts(keys)
    bigrams = partial_counts.take(order[starts])
    bigrams["count"] = np.diff(
        lengths_to_offsets(partial_counts["count"][order])[np.append(starts, len(keys))]
    )
    is_singleton = bigrams["count"] == 1
    yield inbox.keep("singles", keys[starts[is_singleton]])
    yield inbox.keep("repeats", bigrams.compress(~is_singleton))
    word_counts = _aggregate_word_counts(
        *_factorize_words(bigrams), bigrams["count"], is_singleton
    )
    yield partition_records(
        "tallies", word_counts, word_counts["key"], n_ranges, inbox.address
    )


def _reduce_word_counts(inbox: PartitionInbox) -> Iterator[pa.Table]:
    partial_counts = inbox.records("tallies", _TALLY)
    keys, word_idx = factorize_keys(partial_counts["key"])
    words = _build_records(
        _TALLY,
        keys,
        *(
            _sum_by_index(word_idx, partial_counts[name], len(keys))
            for name in _TALLY.names[1:]
        ),
    )
    yield inbox.keep("words", words)
    yield inbox.report("n_words", len(words))
    yield inbox.report("n_tokens", words["count"].sum())


@dataclass(frozen=True)
class _GibbsSweep:
    """One Gibbs sweep. `parent_tables` and `total_weight` hold the parent's state from the previous sweep."""

    settings: PitmanYorSettings
    number: int
    n_ranges: int
    n_words: int
    parent_tables: float
    total_weight: float

    @property
    def unseen(self) -> float:
        """The weight that the parent's base distribution adds to every word."""
        new_table_weight = (
            self.settings.parent_strength
            + self.settings.parent_discount * self.parent_tables
        )
        return new_table_weight / (self.n_words + 1)

    def seat_contexts(self, inbox: PartitionInbox) -> Iterator[pa.Table]:
        """Sample table counts for repeated bigrams and send them to both words' partitions. Sweep 0 uses a heuristic."""
        bigrams = inbox.records("repeats", _PAIR)
        discount = self.settings.discount
        table_counts = np.rint(bigrams["count"] ** discount).astype(np.int64)
        words, context_idx, word_idx = _factorize_words(bigrams)
        if self.number:
            weights = inbox.records("weights", _WORD_WEIGHTS)
            table_weights = (
                weights["as_context"][context_idx].astype(float)
                * weights["as_dish"][word_idx]
                / self.total_weight
            )
            table_counts = sample_table_counts(
                bigrams["count"],
                table_weights,
                discount,
                self._random(0, inbox.address),
            )
        if self.number > self.settings.burn_in:
            yield inbox.keep(
                "pair_samples",
                (bigrams["count"] - discount * table_counts).astype(np.float32),
                self.number,
            )
        word_counts = _aggregate_word_counts(
            words, context_idx, word_idx, bigrams["count"], table_counts
        )
        yield partition_records(
            "tables", word_counts, words, self.n_ranges, inbox.address
        )

    def seat_parent(self, inbox: PartitionInbox) -> Iterator[pa.Table]:
        """Sample each word's parent table count, and draw the weights used to resample bigrams in the next sweep."""
        settings = self.settings
        rng = self._random(1, inbox.address)
        words = inbox.records("words", _TALLY).copy()
        partial_counts = inbox.records("tables", _TALLY)
        word_idx = np.searchsorted(words["key"], partial_counts["key"])
        for name in ("tables", "served"):
            np.add.at(words[name], word_idx, partial_counts[name])

        shape = settings.parent_strength / settings.parent_discount + self.parent_tables
        table_weight = (
            settings.parent_discount
            * self._random(2, 0).gamma(shape)
            / (self.n_words + 1)
        )
        table_counts = sample_table_counts(
            words["served"],
            np.full(len(words), table_weight),
            settings.parent_discount,
            rng,
        )
        discounted_counts = words["served"] - settings.parent_discount * table_counts
        new_table_weights = settings.strength + settings.discount * words["tables"]
        # An auxiliary gamma variable with mean `new_table_weights` decouples each dish from the rest of its
        # restaurant. Once normalized, the parent's weights are a Dirichlet sample.
        context_weights = settings.discount * rng.gamma(
            new_table_weights / settings.discount
        )
        parent_weights = rng.gamma(discounted_counts + self.unseen)

        yield inbox.reply(
            "tables",
            _TALLY,
            "weights",
            _build_records(
                _WORD_WEIGHTS, context_weights[word_idx], parent_weights[word_idx]
            ),
        )
        yield inbox.report("total_weight", parent_weights.sum())
        yield inbox.report("parent_customers", words["served"].sum())
        yield inbox.report("parent_tables", table_counts.sum())
        if self.number > settings.burn_in:
            yield inbox.keep(
                "word_samples",
                _build_records(_WORD_WEIGHTS, new_table_weights, discounted_counts),
                self.number,
            )
            yield inbox.keep(
                "pair_samples", inbox.records("pair_samples", np.float32), self.number
            )

    def _random(self, stream_id: int, address: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries draw the same values."""
        return np.random.default_rng(
            [self.settings.seed, self.number, stream_id, address]
        )


def _filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(F.col("kind").isin(*kinds))


def _sum_amounts_by_kind(*kinds: str) -> dict[str, Column]:
    return {
        kind: F.coalesce(
            F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0.0)
        )
        for kind in kinds
    }


def fit_pitman_yor(
    docs: DataFrame, settings: PitmanYorSettings = PitmanYorSettings()
) -> PitmanYorModel:
    """Fit the model on all rows, splitting each text on ASCII whitespace, lowercasing A to Z and appending EOS.

    Null or empty text contributes only the EOS token, and duplicate rows count each time. The model is stored in
    the shared directory. It depends on the texts and the seed, but not on input partitioning.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select("text")
    n_ranges = max(
        _MIN_RANGES, math.ceil(count_text_bytes(docs) / _TEXT_BYTES_PER_TASK)
    )
    n_tasks = (
        n_ranges
        if n_ranges > _MIN_RANGES
        else min(n_ranges, compute_num_partitions(spark, 0, 1))
    )
    cores = spark.sparkContext.defaultParallelism
    n_light_tasks = min(
        n_tasks, max(_MIN_RANGES, cores, math.ceil(n_ranges / _RANGES_PER_LIGHT_TASK))
    )

    with scratch_tables(spark) as save:
        partial_counts = texts.mapInArrow(
            partial(_count_bigrams, n_ranges), MESSAGE_SCHEMA
        )
        merged_counts = save(
            deliver(partial_counts, n_tasks, partial(_reduce_bigram_counts, n_ranges))
        )
        singletons, repeated_bigrams = (
            save_table(_filter_by_kind(merged_counts, kind))
            for kind in ("singles", "repeats")
        )
        words = save_table(
            deliver(
                _filter_by_kind(merged_counts, "tallies"),
                n_light_tasks,
                _reduce_word_counts,
            ),
            **_sum_amounts_by_kind("n_words", "n_tokens"),
        )
    corpus_stats = get_table_stats(words)
    parent_aggs = _sum_amounts_by_kind(
        "total_weight", "parent_customers", "parent_tables"
    )

    with scratch_tables(spark) as save:
        sweep = _GibbsSweep(
            settings,
            0,
            n_ranges,
            int(corpus_stats["n_words"]),
            corpus_stats["n_words"],
            1.0,
        )
        sweep_input, samples, parent_totals = repeated_bigrams, [], []
        for sweep_idx in range(1 + settings.burn_in + settings.samples):
            context_output = deliver(sweep_input, n_light_tasks, sweep.seat_contexts)
            sweep_output = save(
                deliver(context_output.union(words), n_light_tasks, sweep.seat_parent),
                **parent_aggs,
            )
            parent_stats = get_table_stats(sweep_output)
            if sweep_idx > settings.burn_in:
                samples.append(
                    _filter_by_kind(sweep_output, "pair_samples", "word_samples")
                )
                parent_totals.append(
                    (
                        int(parent_stats["parent_customers"]),
                        int(parent_stats["parent_tables"]),
                    )
                )
            sweep_input, total_weight = (
                repeated_bigrams.union(_filter_by_kind(sweep_output, "weights")),
                parent_stats["total_weight"] + sweep.unseen,
            )
            sweep = _GibbsSweep(
                settings,
                sweep_idx + 1,
                n_ranges,
                sweep.n_words,
                parent_stats["parent_tables"],
                total_weight,
            )
        model_state = reduce(
            DataFrame.union,
            [
                singletons,
                repeated_bigrams,
                words,
                save_table(reduce(DataFrame.union, samples)),
            ],
        )
    return PitmanYorModel(
        settings,
        model_state,
        n_ranges,
        int(corpus_stats["n_tokens"]),
        sweep.n_words,
        *zip(*parent_totals),
    )


def _find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in the sorted `keys`, or `len(keys)` if it is missing."""
    indices = np.searchsorted(keys, lookup_keys)
    return np.where(
        np.append(keys, BOUNDARY)[indices] == lookup_keys, indices, len(keys)
    )


@dataclass(frozen=True)
class _Scorer:
    """Scores a block of documents by looking up its distinct words and bigrams in the model's partitions."""

    settings: PitmanYorSettings
    n_ranges: int
    n_tokens: int
    n_words: int
    parent_customers: tuple[int, ...]
    parent_tables: tuple[int, ...]

    @property
    def _word_answer(self) -> np.dtype:
        return np.dtype(
            [("count", "<i8"), ("samples", _WORD_WEIGHTS, (self.settings.samples,))]
        )

    @property
    def _pair_answer(self) -> np.dtype:
        return np.dtype([("samples", "<f4", (self.settings.samples,))])

    def ask(self, block: pa.Table) -> pa.Table:
        """Build lookup requests for the block's distinct words and bigrams."""
        tokens = hash_tokens(block["text"].combine_chunks())[0]
        requests = []
        for kind, keys in (
            ("word?", np.sort(tokens)),
            ("pair?", np.sort(_hash_bigrams(np.roll(tokens, 1), tokens))),
        ):
            distinct_keys = keys[find_run_starts(keys)]
            requests.append(
                partition_records(
                    kind,
                    distinct_keys,
                    distinct_keys,
                    self.n_ranges,
                    block["block"][0].as_py(),
                )
            )
        return pa.concat_tables(requests)

    def answer(self, inbox: PartitionInbox) -> Iterator[pa.Table]:
        """Serve one partition's requests. In each lookup table, the row after the stored keys is for unseen keys."""
        settings = self.settings
        words = inbox.records("words", _TALLY)
        bigrams = inbox.records("repeats", _PAIR)
        lookup = np.zeros(len(words) + 1, self._word_answer)
        lookup["count"][:-1] = words["count"]
        lookup["samples"][:-1] = (
            inbox.records("word_samples", _WORD_WEIGHTS).reshape(settings.samples, -1).T
        )
        lookup["samples"]["as_context"][-1] = settings.strength
        yield inbox.reply(
            "word?",
            _KEY,
            "word",
            lookup.take(_find_key_indices(words["key"], inbox.records("word?", _KEY))),
        )

        # All singleton bigrams share one extra row. Searching in key order improves CPU cache locality.
        lookup = np.zeros(len(bigrams) + 2, self._pair_answer)
        lookup["samples"][:-2] = (
            inbox.records("pair_samples", np.float32).reshape(settings.samples, -1).T
        )
        lookup["samples"][-1] = 1 - settings.discount
        (lookup_keys, order), singletons = sort_with_indices(
            inbox.records("pair?", _KEY)
        ), inbox.records("singles", _KEY)
        repeated_idx = _find_key_indices(
            _hash_bigrams(bigrams["context"], bigrams["dish"]), lookup_keys
        )
        rows = np.empty(len(lookup_keys), np.int32)
        rows[order] = np.where(
            _find_key_indices(singletons, lookup_keys) < len(singletons),
            len(bigrams) + 1,
            repeated_idx,
        )
        yield inbox.reply("pair?", _KEY, "pair", lookup.take(rows))

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score the block's documents from the lookup responses, returning rows with the `SCORES` schema."""
        settings = self.settings
        inbox = PartitionInbox(responses)
        tokens, n_tokens = hash_tokens(block["text"].combine_chunks())
        word_idx = factorize_keys(tokens)[1]
        bigram_idx = factorize_keys(_hash_bigrams(np.roll(tokens, 1), tokens))[1]
        context_idx = np.roll(word_idx, 1)
        words = inbox.records("word", self._word_answer)
        bigrams = inbox.records("pair", self._pair_answer)

        numerators = np.zeros(len(tokens))
        for sample_idx, (n_customers, n_tables) in enumerate(
            zip(self.parent_customers, self.parent_tables, strict=True)
        ):
            weights = words["samples"][:, sample_idx]
            base_weight = (
                settings.parent_strength + settings.parent_discount * n_tables
            ) / (self.n_words + 1)
            parent_probs = (weights["as_dish"].astype(float) + base_weight) / (
                settings.parent_strength + n_customers
            )
            numerators += bigrams["samples"][:, sample_idx].take(bigram_idx) + weights[
                "as_context"
            ].take(context_idx) * parent_probs.take(word_idx)
        probabilities = numerators / (
            settings.samples * (settings.strength + words["count"])
        ).take(context_idx)
        unigram_log_probs = np.log10(
            (words["count"] + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
        )

        starts = lengths_to_offsets(n_tokens)[:-1]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat(
                    (words["count"] > 0).take(word_idx), starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(block), self.n_tokens),
                "base_score": np.add.reduceat(unigram_log_probs.take(word_idx), starts),
                "score": np.add.reduceat(np.log10(probabilities), starts),
            }
        )


def score_documents(
    docs: DataFrame, model: PitmanYorModel, passes: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `score` (log10 probability under the model) and `perplexity`.

    For comparison, also returns `n_known` (tokens seen in training), `train_tokens`, and `base_score`, the unigram
    log10 probability with add-0.5 smoothing. Null or empty text is scored as a single EOS token. Each row is scored
    independently, even if its id is null or duplicated, and other columns are ignored. A model fitted on an empty
    corpus has only the OOV word and scores everything 0. Rows are split across up to `passes` passes, which reduces
    peak shuffle storage without changing the result.
    """
    scorer = _Scorer(
        **{name: getattr(model, name) for name in _Scorer.__dataclass_fields__}
    )
    size = count_text_bytes(docs)
    passes = max(1, min(passes, size // _TEXT_BYTES_PER_TASK))
    n_blocks = compute_num_partitions(
        docs.sparkSession, size / passes, _TEXT_BYTES_PER_TASK
    )
    docs_with_block = select_id_and_text(docs).withColumn(
        "block", F.pmod(F.hash("doc_id", "text"), F.lit(n_blocks * passes))
    )

    def score_pass(pass_idx: int) -> DataFrame:
        blocks = (
            docs_with_block.filter(f"block DIV {n_blocks} = {pass_idx}")
            .repartitionById(n_blocks, "block")
            .groupBy("block")
        )
        requests = blocks.applyInArrow(lambda block: scorer.ask(block), MESSAGE_SCHEMA)
        responses = deliver(
            requests.union(model.parcels), min(n_blocks, model.n_ranges), scorer.answer
        )
        inboxes = responses.repartitionById(n_blocks, "address").groupBy("address")
        return save_table(
            blocks.cogroup(inboxes).applyInArrow(
                lambda block, inbox: scorer.score(block, inbox), SCORES
            )
        )

    scores = reduce(DataFrame.union, map(score_pass, range(passes)))
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
