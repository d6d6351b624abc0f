"""Document scoring with a hierarchical Pitman-Yor bigram language model (Teh, ACL 2006).

The model uses the Chinese restaurant process representation. Each context word has a restaurant
whose customers are the tokens that follow it, each seated at a table labelled with its word (the
dish). Every table is in turn a customer of one shared parent restaurant, whose base distribution is
uniform over the vocabulary and one unknown word. Table counts are sampled by blocked Gibbs sweeps,
and a token's probability is the mean of its predictive probabilities over the post-burn-in samples.

A sweep alternates between two steps that are each independent across shards:

* Per word: aggregate its table counts, resample its table count in the parent, and draw two gamma
  variables: its new-table weight as a context (``opening``) and its unigram weight (``popularity``).
* Per bigram: resample its table count given those two weights. A bigram that occurs once always
  has one table, so it is counted in advance and excluded from the sweeps.

All training bigrams are kept; nothing is pruned or broadcast. Words and bigrams are pre-aggregated
per block before the shuffle, and bigrams are partitioned by both words, so frequent words do not
cause skew. Words are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallymart.llm import arrays
from tallymart.llm.parcels import (
    RecordKind,
    Shards,
    partition_into_blocks,
    apply_per_shard,
    get_shard_id,
)
from tallymart.llm.seating import draw_tables
from tallymart.llm.tasks import ship_library, text_or_empty
from tallymart.llm.words import dictionary_encode_words
from tallymart.operators.joins import union_all
from tallymart.session import materialize

# A block's distinct words and bigrams. The slot is the block-local index used to match responses.
_WORD_OCCURRENCE = RecordKind("mention", hash="u8", count="u4", block="u4", slot="u4")
_WORD_ID = RecordKind("number", slot="u4", word="i8")
_PAIR = RecordKind("pair", context="i8", word="i8", count="u4", block="u4", slot="u4")
_PAIR_COUNTS = RecordKind("pair seats", slot="u4", customers="i8", further_tables="i8")
# Sampler state. "own" counts a word's tables as a context, "served" its tables as the next word.
_DISH = RecordKind("dish", context="i8", word="i8", customers="i8")
_SEATING = RecordKind("seating", dish="u4", tables="i8")
_WORD_COUNTS = RecordKind("tally", word="i8", sender="i4", own="i8", served="i8")
_WEIGHT = RecordKind("weight", word="i8", opening="f4", popularity="f4")
_WORD_STATE = RecordKind(
    "standing", sweep="u2", rank="u4", own="i8", served="i8", in_parent="i8"
)
_PARENT_TOTALS = RecordKind("parent", customers="i8", tables="i8", popularity="f8")
_CORPUS_TOTALS = RecordKind("corpus", tokens="i8", words="i8")

_SENTINEL_ID = -1
_TEXT_BYTES_PER_BATCH = 1 << 20
_TOKENS_PER_BATCH = 1 << 17
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class SamplerConfig:
    """Model hyperparameters and the number of burn-in and sampling sweeps."""

    discount: float = 0.85
    strength: float = 1.0
    parent_discount: float = 0.6
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts lie strictly between 0 and 1")
        if min(self.strength, self.parent_strength, self.burn_in, self.samples) <= 0:
            raise ValueError("strengths and sweep counts must be positive")


def score_documents(
    docs: DataFrame,
    train: Column,
    config: SamplerConfig = SamplerConfig(),
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Fit the model on rows where ``train`` is true, and score the full ``text`` of every row.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended per document.
    Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the text's log10 probability as ``score``, its ``perplexity`` per token, and
    the ``base_score`` of an add-one-smoothed unigram baseline.

    Null or empty text yields only the end token, and a null ``train`` is treated as false. Duplicate
    rows and rows with null ids are counted and scored. Without training rows every token is the
    unknown word and has probability 1. Other columns are ignored; empty input returns no rows.
    Sampling depends on the seed and the number of blocks, but not on row order or task retries.
    """
    ship_library(docs.sparkSession)
    input_df = docs.select(
        col("doc_id").cast("long"), text_or_empty("text"), coalesce(train, lit(False))
    ).toDF("doc_id", "text", "trained")
    shards, partitioned = partition_into_blocks(input_df, block_bytes)
    steps = _TaskSteps(config, shards.count)
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            """Eagerly cache ``df`` for reuse. Evicted partitions are recomputed from shuffle files."""
            stack.callback(df.persist(StorageLevel.MEMORY_ONLY).unpersist)
            df.count()
            return df

        blocks = cache(partitioned)
        occurrences = cache(shards.deliver(apply_per_shard(steps.list_words, blocks)))
        vocab_messages = cache(apply_per_shard(steps.number_words, occurrences))
        corpus_totals = _sum_records(_CORPUS_TOTALS, vocab_messages)
        word_ids = shards.deliver(_WORD_ID.of(vocab_messages))
        pairs = cache(
            shards.deliver(apply_per_shard(steps.list_pairs, blocks, word_ids))
        )
        samples, parent_samples = _run_sweeps(
            pairs, shards, steps, corpus_totals["words"], cache
        )

        pair_stats = apply_per_shard(
            steps.answer_pairs, pairs, shards.deliver(_SEATING.of(samples))
        )
        word_stats = apply_per_shard(
            steps.answer_words, occurrences, shards.deliver(_WORD_STATE.of(samples))
        )
        responses = shards.deliver(pair_stats.union(word_stats))
        score_block = partial(steps.score, corpus_totals, parent_samples)
        scores = materialize(
            apply_per_shard(score_block, blocks, responses, schema=_SCORE_SCHEMA)
        )
    return scores.withColumns(
        {
            "train_tokens": lit(corpus_totals["tokens"]).cast("long"),
            "perplexity": F.pow(10, -col("score") / col("n_tokens")),
        }
    )


def _run_sweeps(
    pairs: DataFrame,
    shards: Shards,
    steps: _TaskSteps,
    vocab_size: int,
    cache: Callable,
) -> tuple[DataFrame, list[dict]]:
    """Run the Gibbs sweeps. Return the post-burn-in samples and each sample's parent totals."""
    config = steps.sampler
    rng = np.random.default_rng(config.seed)
    bigram_counts = cache(apply_per_shard(steps.split_dishes, pairs))
    repeated_bigrams = cache(shards.deliver(_DISH.of(bigram_counts)))
    singleton_counts = cache(
        shards.deliver(
            apply_per_shard(
                steps.add_tallies, shards.deliver(_WORD_COUNTS.of(bigram_counts))
            )
        )
    )

    bigram_state = materialize(apply_per_shard(steps.seat_first, repeated_bigrams))
    parent_totals = {"tables": vocab_size}
    samples = []
    parent_samples = []
    n_sweeps = config.burn_in + config.samples
    for sweep in range(n_sweeps):
        parent_weight = rng.gamma(
            config.parent_strength / config.parent_discount + parent_totals["tables"]
        )
        sample_weights = partial(
            steps.weigh_words,
            sweep,
            config.parent_discount * parent_weight / (vocab_size + 1),
        )
        word_state = cache(
            apply_per_shard(
                sample_weights,
                singleton_counts,
                shards.deliver(_WORD_COUNTS.of(bigram_state)),
            )
        )
        parent_totals = _sum_records(_PARENT_TOTALS, word_state)
        if sweep >= config.burn_in:
            samples += [
                _SEATING.of(bigram_state),
                materialize(_WORD_STATE.of(word_state)),
            ]
            parent_samples.append(parent_totals)
        if sweep + 1 < n_sweeps:
            backoff_mass = (
                config.parent_strength
                + config.parent_discount * parent_totals["tables"]
            )
            base_mass = rng.gamma(backoff_mass)
            base_weight = base_mass / (vocab_size + 1)
            total_weight = base_mass + parent_totals["popularity"]
            resample_tables = partial(steps.reseat, sweep, base_weight, total_weight)
            bigram_state = materialize(
                apply_per_shard(
                    resample_tables,
                    repeated_bigrams,
                    shards.deliver(_WEIGHT.of(word_state)),
                )
            )
        word_state.unpersist()
    return union_all(samples), parent_samples


def _sum_records(kind: RecordKind, messages: DataFrame) -> dict:
    """Collect one record per shard to the driver and sum each field."""
    records = np.sort(kind.unpack(kind.of(messages).toArrow()))
    return {name: records[name].sum().item() for name in kind.dtype.names}


class _BlockTokens:
    """A block's tokens, dictionary-encoded as indices into its sorted distinct word hashes."""

    def __init__(self, block: pa.Table):
        chunks = block["text"].chunks
        batches = (
            batch
            for chunk in chunks
            for batch in arrays.text_slices(chunk, _TEXT_BYTES_PER_BATCH)
        )
        hashes, codes, lengths = zip(*map(self._split, batches))
        self.hashes, inverse = arrays.factorize(np.concatenate(hashes))
        starts = arrays.lengths_to_offsets(list(map(len, hashes)))
        self.codes = np.concatenate(
            [inverse[start:][batch_codes] for start, batch_codes in zip(starts, codes)]
        )
        self.offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
        self.trained = np.repeat(block["trained"].to_numpy(), np.diff(self.offsets))

    @staticmethod
    def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, codes, offsets = dictionary_encode_words(
            pc.ascii_split_whitespace(pc.ascii_lower(texts))
        )
        # Words are never empty, so the empty string can represent the end token.
        hashes = arrays.hash_strings(
            pa.concat_arrays([words, pa.array([""], words.type)])
        )
        return hashes, np.insert(codes, offsets[1:], len(words)), np.diff(offsets) + 1


@dataclass(frozen=True)
class _TaskSteps:
    """Per-shard functions that run on the executors, listed in execution order."""

    sampler: SamplerConfig
    shards: int

    def list_words(self, block: pa.Table) -> pa.Table:
        tokens = _BlockTokens(block)
        counts = np.bincount(tokens.codes[tokens.trained], minlength=len(tokens.hashes))
        target_shards = (tokens.hashes >> 32) * self.shards >> 32
        slots = np.arange(len(counts))
        sender = get_shard_id(block)
        return _WORD_OCCURRENCE.send(
            target_shards, hash=tokens.hashes, count=counts, block=sender, slot=slots
        )

    def number_words(self, messages: pa.Table) -> pa.Table:
        """Assign each word a compact id that encodes its shard and its rank within that shard."""
        occurrences = _WORD_OCCURRENCE.unpack(messages)
        shard = get_shard_id(messages)
        ranks, counts = _rank_words(occurrences)
        word_ids = ranks * self.shards + shard
        responses = _WORD_ID.send(
            occurrences["block"], slot=occurrences["slot"], word=word_ids
        )
        totals = _CORPUS_TOTALS.send(
            shard, tokens=[counts.sum()], words=[np.count_nonzero(counts)]
        )
        return pa.concat_tables([responses, totals])

    def list_pairs(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        tokens = _BlockTokens(block)
        word_ids = _sort_by_slot(_WORD_ID.unpack(messages))["word"]
        target_shards, contexts, words, slots = self._pairs(tokens, word_ids)
        counts = np.bincount(slots[tokens.trained], minlength=len(target_shards))
        outgoing = [
            _PAIR.send(
                target_shards[batch],
                context=contexts[batch],
                word=words[batch],
                count=counts[batch],
                block=get_shard_id(block),
                slot=np.arange(*batch.indices(len(target_shards))),
            )
            for batch in _token_batch_slices(len(target_shards))
        ]
        return pa.concat_tables(outgoing)

    def split_dishes(self, messages: pa.Table) -> pa.Table:
        """Keep repeated bigrams for sampling, and aggregate singletons into per-word table counts."""
        bigrams, _ = _merge_pair_counts(_PAIR.unpack(messages))
        singletons = bigrams[bigrams["customers"] == 1]
        repeated = _DISH.pack(get_shard_id(messages), bigrams[bigrams["customers"] > 1])
        return pa.concat_tables(
            [repeated, self._tally(singletons, singletons["customers"], _SENTINEL_ID)]
        )

    def add_tallies(self, messages: pa.Table) -> pa.Table:
        partial_counts = _WORD_COUNTS.unpack(messages)
        shard = get_shard_id(messages)
        context_tables, word_tables = self._per_rank(partial_counts)
        word_ids = np.arange(len(context_tables)) * self.shards + shard
        return _WORD_COUNTS.send(
            shard,
            word=word_ids,
            sender=_SENTINEL_ID,
            own=context_tables,
            served=word_tables,
        )

    def seat_first(self, messages: pa.Table) -> pa.Table:
        """Initialise each bigram's table count to roughly its expected value under the prior."""
        bigrams = _DISH.unpack(messages)
        table_counts = (bigrams["customers"] ** self.sampler.discount).astype(np.int64)
        return self._seated(bigrams, table_counts, get_shard_id(messages))

    def weigh_words(
        self,
        sweep: int,
        new_table_weight: float,
        singleton_counts: pa.Table,
        sampled_counts: pa.Table,
    ) -> pa.Table:
        messages = pa.concat_tables(
            [singleton_counts, sampled_counts], promote_options="default"
        )
        config = self.sampler
        partial_counts = _WORD_COUNTS.unpack(messages)
        shard = get_shard_id(messages)
        rng = np.random.default_rng([config.seed, 2 * sweep + 1, shard])
        context_tables, word_tables = self._per_rank(partial_counts)
        parent_tables = draw_tables(
            word_tables,
            np.full(len(context_tables), new_table_weight),
            config.parent_discount,
            rng,
        )
        context_weights = rng.gamma(config.strength / config.discount + context_tables)
        unigram_weights = rng.gamma(
            word_tables - config.parent_discount * parent_tables
        )

        requests = partial_counts[partial_counts["sender"] != _SENTINEL_ID]
        requested_ranks = requests["word"] // self.shards
        # Random values compress poorly, so zero out the weights that the receiving shard won't use.
        weights = {
            "opening": _quantize_weights(
                context_weights[requested_ranks] * (requests["own"] > 0)
            ),
            "popularity": _quantize_weights(
                unigram_weights[requested_ranks] * (requests["served"] > 0)
            ),
        }
        word_state = {
            "own": context_tables,
            "served": word_tables,
            "in_parent": parent_tables,
        }
        totals = {"customers": [word_tables.sum()], "tables": [parent_tables.sum()]}
        return pa.concat_tables(
            [
                _WEIGHT.send(requests["sender"], word=requests["word"], **weights),
                _WORD_STATE.send(
                    shard,
                    sweep=sweep,
                    rank=np.arange(len(context_tables)),
                    **word_state,
                ),
                _PARENT_TOTALS.send(
                    shard, popularity=[unigram_weights.sum()], **totals
                ),
            ]
        )

    def reseat(
        self,
        sweep: int,
        base_weight: float,
        total_weight: float,
        bigram_messages: pa.Table,
        weight_messages: pa.Table,
    ) -> pa.Table:
        """Resample table counts with parent probability ``(popularity + base_weight) / total_weight``."""
        bigrams = _DISH.unpack(bigram_messages)
        weights = _WEIGHT.unpack(weight_messages)
        shard = get_shard_id(bigram_messages)
        weights = weights.take(np.argsort(weights["word"]))
        word_ids = np.ascontiguousarray(weights["word"])
        context_weights = weights["opening"][
            np.searchsorted(word_ids, bigrams["context"])
        ].astype(np.float64)
        unigram_weights = weights["popularity"][
            np.searchsorted(word_ids, bigrams["word"])
        ]
        new_table_weights = (
            self.sampler.discount
            * context_weights
            * (unigram_weights + base_weight)
            / total_weight
        )
        rng = np.random.default_rng([self.sampler.seed, 2 * sweep + 2, shard])
        table_counts = draw_tables(
            bigrams["customers"], new_table_weights, self.sampler.discount, rng
        )
        return self._seated(bigrams, table_counts, shard)

    def answer_pairs(self, messages: pa.Table, samples: pa.Table) -> pa.Table:
        """Send blocks each bigram's count and its tables beyond the first, summed over samples."""
        pairs = _PAIR.unpack(messages)
        table_samples = _SEATING.unpack(samples)
        bigrams, bigram_indices = _merge_pair_counts(pairs)
        extra_tables = np.zeros(len(bigrams), np.int64)
        extra_tables[bigrams["customers"] > 1] = _sum_by_index(
            table_samples["dish"], table_samples["tables"] - 1
        )
        responses = [
            _PAIR_COUNTS.send(
                pairs["block"][batch],
                slot=pairs["slot"][batch],
                customers=bigrams["customers"][bigram_indices[batch]],
                further_tables=extra_tables[bigram_indices[batch]],
            )
            for batch in _token_batch_slices(len(pairs))
        ]
        return pa.concat_tables(responses)

    def answer_words(self, messages: pa.Table, samples: pa.Table) -> pa.Table:
        """Send blocks each word's count and table counts, with ``own`` and ``served`` as deltas."""
        occurrences = _WORD_OCCURRENCE.unpack(messages)
        word_states = _WORD_STATE.unpack(samples)
        ranks, counts = _rank_words(occurrences)
        word_stats = np.zeros(len(counts), self._word.dtype)
        word_stats["word"] = np.arange(len(counts)) * self.shards + get_shard_id(
            messages
        )
        word_stats["count"] = counts
        indices = word_states["rank"], word_states["sweep"] - self.sampler.burn_in
        word_stats["fewer_own"][indices] = (
            counts[word_states["rank"]] - word_states["own"]
        )
        word_stats["fewer_served"][indices] = (
            counts[word_states["rank"]] - word_states["served"]
        )
        word_stats["in_parent"][indices] = word_states["in_parent"]
        responses = word_stats.take(ranks)
        responses["slot"] = occurrences["slot"]
        return self._word.pack(occurrences["block"], responses)

    def score(
        self,
        corpus_totals: dict,
        parent_samples: list[dict],
        block: pa.Table,
        messages: pa.Table,
    ) -> pa.Table:
        tokens = _BlockTokens(block)
        word_stats = _sort_by_slot(self._word.unpack(messages))
        config = self.sampler
        word_ids = word_stats["word"].copy()
        counts = word_stats["count"].copy()
        backoff_mass, parent_probs = self._backing_off(
            word_stats, parent_samples, 1 / (corpus_totals["words"] + 1)
        )
        del word_stats
        slots = self._pairs(tokens, word_ids)[-1]
        discounted_counts = self._own_masses(messages)
        contexts = np.roll(tokens.codes, 1)
        unigram_log_probs = np.log10(
            (counts + 1) / (corpus_totals["tokens"] + corpus_totals["words"] + 1)
        )
        n_known, base_scores, scores = np.zeros((3, len(block)))
        for batch in _token_batch_slices(len(slots)):
            context = contexts[batch]
            word = tokens.codes[batch]
            mean_backoff = np.einsum(
                "ij,ij->i", backoff_mass[context], parent_probs[word]
            ) / len(parent_samples)
            # Every token has a successor, so a word's count equals its count as a context.
            token_probs = (discounted_counts[slots[batch]] + mean_backoff) / (
                config.strength + counts[context]
            )
            doc_indices = arrays.offsets_to_row_indices(
                tokens.offsets.clip(batch.start, batch.stop)
            )
            n_known += np.bincount(doc_indices, counts[word] > 0, len(block))
            base_scores += np.bincount(doc_indices, unigram_log_probs[word], len(block))
            scores += np.bincount(doc_indices, np.log10(token_probs), len(block))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "trained": block["trained"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": n_known.astype(np.int64),
                "base_score": base_scores,
                "score": scores,
            }
        )

    @cached_property
    def _word(self) -> RecordKind:
        per_sample_dtype = "i8", (self.sampler.samples,)
        table_count_fields = dict.fromkeys(
            ("fewer_own", "fewer_served", "in_parent"), per_sample_dtype
        )
        return RecordKind(
            "word", slot="u4", word="i8", count="i8", **table_count_fields
        )

    def _backing_off(
        self, word_stats: np.ndarray, parent_samples: list[dict], uniform_prob: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the backoff mass and parent probability for each word and sample."""
        config = self.sampler
        counts = word_stats["count"][:, None]
        customer_counts, table_counts = np.array(
            [(p["customers"], p["tables"]) for p in parent_samples]
        ).T
        discounted_counts = (
            counts
            - word_stats["fewer_served"]
            - config.parent_discount * word_stats["in_parent"]
        )
        base_weight = (
            config.parent_strength + config.parent_discount * table_counts
        ) * uniform_prob
        backoff_mass = config.strength + config.discount * (
            counts - word_stats["fewer_own"]
        )
        return backoff_mass, (discounted_counts + base_weight) / (
            config.parent_strength + customer_counts
        )

    def _own_masses(self, messages: pa.Table) -> np.ndarray:
        """Return the discounted bigram count for each slot, averaged over samples."""
        pair_counts = _PAIR_COUNTS.unpack(messages)
        mean_tables = (pair_counts["customers"] > 0) + pair_counts[
            "further_tables"
        ] / self.sampler.samples
        discounted_counts = np.empty(len(pair_counts))
        discounted_counts[pair_counts["slot"]] = (
            pair_counts["customers"] - self.sampler.discount * mean_tables
        )
        return discounted_counts

    def _pairs(
        self, tokens: _BlockTokens, word_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a block's distinct bigrams as sorted (shard, context, word), and each token's slot.

        The first token of a document uses the end token as its context.
        """
        word_ids, codes = arrays.factorize(word_ids)
        codes = codes[tokens.codes]
        keys, bigram_indices = arrays.factorize(
            np.roll(codes, 1).astype(np.int64) << 32 | codes
        )
        context_buckets, word_buckets = (
            arrays.mix64(2 * word_ids + salt) % self.shards for salt in (0, 1)
        )
        contexts = (keys >> 32).astype(np.int32)
        words = keys.astype(np.int32)
        target_shards = (
            context_buckets.astype(np.int32)[contexts]
            + word_buckets.astype(np.int32)[words]
        )
        target_shards %= self.shards
        order = arrays.stable_argsort(target_shards)
        slots = np.empty(len(order), np.int32)
        slots[order] = np.arange(len(order), dtype=np.int32)
        return (
            target_shards[order],
            word_ids[contexts[order]],
            word_ids[words[order]],
            slots[bigram_indices],
        )

    def _per_rank(self, partial_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks = partial_counts["word"] // self.shards
        return _sum_by_index(ranks, partial_counts["own"]), _sum_by_index(
            ranks, partial_counts["served"]
        )

    def _seated(
        self, bigrams: np.ndarray, table_counts: np.ndarray, shard: int
    ) -> pa.Table:
        bigram_state = _SEATING.send(
            shard, dish=np.arange(len(table_counts)), tables=table_counts
        )
        return pa.concat_tables(
            [bigram_state, self._tally(bigrams, table_counts, shard)]
        )

    def _tally(
        self, bigrams: np.ndarray, table_counts: np.ndarray, sender: int
    ) -> pa.Table:
        """Sum table counts by context and by word, and send the sums to each word's shard."""
        all_ids = np.concatenate([bigrams["context"], bigrams["word"]])
        word_ids, inverse = np.unique(all_ids, return_inverse=True)
        context_tables, word_tables = (
            _sum_by_index(indices, table_counts, len(word_ids))
            for indices in np.split(inverse, 2)
        )
        return _WORD_COUNTS.send(
            word_ids % self.shards,
            word=word_ids,
            sender=sender,
            own=context_tables,
            served=word_tables,
        )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _token_batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _TOKENS_PER_BATCH)
        for start in range(0, count, _TOKENS_PER_BATCH)
    )


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Round weights to 16 significant bits."""
    mantissas, exponents = np.frexp(weights)
    return np.ldexp(np.rint(mantissas * 2**16), exponents - 16)


def _sort_by_slot(records: np.ndarray) -> np.ndarray:
    return records.take(arrays.stable_argsort(records["slot"]))


def _rank_words(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank a shard's words by descending count. Return each record's rank and each rank's count."""
    _, word_indices = arrays.factorize(occurrences["hash"])
    counts = _sum_by_index(word_indices, occurrences["count"])
    order = np.argsort(-counts, kind="stable")
    return np.argsort(order)[word_indices], counts[order]


def _merge_pair_counts(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts across blocks. Return the sorted distinct bigrams and each pair's index into them."""
    contexts, context_indices = arrays.factorize(pairs["context"])
    words, word_indices = arrays.factorize(pairs["word"])
    keys, bigram_indices = arrays.factorize(
        context_indices.astype(np.int64) << 32 | word_indices
    )
    bigrams = _DISH.records(
        context=contexts[keys >> 32],
        word=words[keys.astype(np.int32)],
        customers=_sum_by_index(bigram_indices, pairs["count"]),
    )
    return bigrams, bigram_indices
