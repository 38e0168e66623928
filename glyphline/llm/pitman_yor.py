"""Score documents with a hierarchical Pitman-Yor n-gram model trained on the corpus itself.

The code uses Chinese restaurant franchise terminology: a restaurant is a context, a dish is a word in that context,
and a seating is an assignment of its occurrences (customers) to tables.

Neither the full vocabulary nor the full set of n-grams is ever collected. Three kinds of task exchange messages:

- A *block* holds a few megabytes of documents. It sends its distinct n-grams and their counts to the shards, and
  later aggregates the returned probabilities into document scores.
- A *shard* holds a partition of the restaurants, keyed by the last context word, and samples their seating. To limit
  skew, the restaurants of a frequent word are split across several shards, salted by dish.
- A *reducer* (``ledgers`` in ``_ShardRouting``) sums a partition of the counts shared between shards: root customers
  per word and totals per split restaurant. It also samples the root's table counts.

Blocks and shards checkpoint the state needed by later stages to the shared scratch directory, so n-grams are
shuffled only once and the state survives executor loss.

Between exchanges, each shard samples against stale counts from the others, as is usual in distributed Gibbs sampling.
The samples used for prediction are synchronized once more, so each is a consistent seating whose probabilities sum to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphline.llm.arrays import (
    combine_hashes,
    factorize,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_pair_keys,
    concat_ranges,
    splitmix64,
    sort_order,
    sum_by_code,
)
from glyphline.llm.parcels import (
    MESSAGE_SCHEMA,
    load_arrays,
    pack_messages,
    unpack_messages,
    save_arrays,
)
from glyphline.llm.seating import Franchise, Level, sample_root_table_counts
from glyphline.llm.tables import deduplicate_by_key, bind_group_function, stores_result
from glyphline.llm.texts import hash_strings, pieces, split_words
from glyphline.session import materialize, create_scratch_dir, get_shuffle_partitions
from glyphline.sources.folders import Folder

SHARD_TOKENS = 2_000_000
BLOCK_BYTES = 8 << 20

# Shard planning counts a word only in batches where it makes up at least one in this many tokens.
_FREQUENT_WORD_DIVISOR = 1 << 17
# A word's key is its hash. The most frequent words store their rank in the top bits instead, which compresses better.
_NUMBER_BITS = 16
# Log probabilities are quantized to multiples of 1 / _LOG_STEPS for the shuffle, far below the sampling noise.
_LOG_STEPS = 4096
# Key shared by the start-of-text context and the end-of-text token.
_BOUNDARY = 0
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class PitmanYor:
    """Model and sampler settings, with one discount and one strength per context length, starting at 0.

    Each of the ``exchanges`` follows ``sweeps`` Gibbs sweeps. Predictions average the final ``samples`` sweeps.
    """

    discounts: tuple[float, ...] = (0.7, 0.8)
    strengths: tuple[float, ...] = (1.0, 10.0)
    exchanges: int = 2
    sweeps: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 2 <= len(self.discounts) == len(self.strengths):
            raise ValueError(
                "Give a discount and a strength for each of at least two context lengths."
            )
        if not (
            0 < min(self.discounts) <= max(self.discounts) < 1
            and min(self.strengths) > 0
        ):
            raise ValueError(
                "Discounts must lie between 0 and 1, and strengths above 0."
            )
        if not (self.exchanges >= 1 and 1 <= self.samples <= self.sweeps):
            raise ValueError(
                "There must be an exchange, and between one sample and one per sweep."
            )

    @property
    def order(self) -> int:
        return len(self.discounts)


class _ShardRouting(NamedTuple):
    """Partitioning plan: the frequent words (boundary first) and the shard fanout of contexts ending in each."""

    n_shards: int
    frequent: np.ndarray
    fanouts: np.ndarray
    other_fanout: int

    @property
    def n_ledgers(self) -> int:
        return -(-self.n_shards // 2)

    def keys(self, vocabulary: pa.Array) -> np.ndarray:
        hashes = hash_strings(vocabulary)
        ranks = (
            pc.index_in(hashes, pa.array(self.frequent))
            .fill_null(0)
            .to_numpy()
            .astype(np.uint64)
        )
        return np.where(ranks > 0, ranks << 64 - _NUMBER_BITS, hashes)

    def fanout(self, keys: np.ndarray) -> np.ndarray:
        ranks = (keys >> 64 - _NUMBER_BITS).view(np.int64)
        return np.where(
            _is_rare(keys),
            np.uint32(self.other_fanout),
            self.fanouts.take(ranks, mode="clip"),
        )

    def shard(
        self, keys: np.ndarray, target_codes: np.ndarray, context_codes: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's shard, given its target word and last context word as indices into ``keys``."""
        hashes = (splitmix64(keys) >> 33).astype(np.uint32)
        return (
            hashes[context_codes]
            + hashes[target_codes] % self.fanout(keys)[context_codes]
        ) % self.n_shards

    def ledgers(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash-partition keys across reducers. Return the sorted reducer ids and the indices that sort them."""
        reducer_ids = splitmix64(keys) % self.n_ledgers
        order = sort_order(reducer_ids)
        return reducer_ids[order], order


class _RootTotals(NamedTuple):
    """Corpus-wide totals: training tokens, vocabulary size, and root customer and table counts per sample."""

    n_tokens: int
    n_words: int
    customers: list[int]
    tables: list[int]


@stores_result
def score_documents(
    documents: DataFrame,
    training: Column | None = None,
    model: PitmanYor = PitmanYor(),
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents matching ``training`` (all by default), then score every document.

    Tokens are the ASCII-lowercased words plus one end token. The base distribution is uniform over the training
    vocabulary plus one unknown word. The output columns are ``doc_id, n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one smoothed unigrams), ``score`` (log10
    probability under the model, with each token's probability averaged over the samples) and ``perplexity``.
    ``shard_tokens`` and ``block_bytes`` only control task size.

    Null or blank text yields a single end token, and long text is never truncated. A null ``training`` value is
    treated as false; with no training data, every token is unknown and scores are 0. Rows with a null id are dropped,
    duplicate ids keep the text that sorts last, and other columns are ignored. Empty input gives empty output.
    """
    spark = documents.sparkSession
    is_training = F.lit(True) if training is None else training.eqNullSafe(True)
    texts = deduplicate_by_key(
        documents.select("doc_id", "text", is_training.alias("learns")),
        "doc_id",
        "text",
        "learns",
    )
    scratch_uri = Folder(spark, create_scratch_dir(spark, "restaurants")).uri
    step = _ExchangeContext(model, _plan_shards(texts, shard_tokens), scratch_uri)
    # Sort so that block boundaries are deterministic across task retries.
    messages = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_count_blocks, step, block_bytes), MESSAGE_SCHEMA
    )
    for exchange in range(1, model.exchanges + 1):
        step = step._replace(exchange=exchange)
        messages, root = _synchronize_counts(
            _process_messages(messages, _run_gibbs_sweeps, step), step
        )
        step = step._replace(root=root)

    scores = _process_messages(
        _process_messages(messages, _predict, step),
        _aggregate_document_scores,
        step,
        _SCORE_SCHEMA,
    )
    train_tokens = F.lit(step.root.n_tokens).cast("bigint").alias("train_tokens")
    perplexity = F.expr("pow(10, -score / n_tokens) AS perplexity")
    return scores.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score", perplexity
    )


class _ExchangeContext(NamedTuple):
    """State shared by the tasks of one exchange. ``root`` holds the totals from the last completed exchange."""

    model: PitmanYor
    routing: _ShardRouting
    folder: str
    exchange: int = 0
    root: _RootTotals | None = None

    @property
    def n_samples(self) -> int:
        return self.model.samples if self.exchange == self.model.exchanges else 1

    def dice(self, *task_key: int) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, self.exchange, *task_key])

    def file(self, *name_parts: str | int) -> str:
        return f"{self.folder}/{'-'.join(map(str, name_parts))}"


def _is_rare(keys: np.ndarray) -> np.ndarray:
    return keys << _NUMBER_BITS > 0


def _process_messages(
    parcels: DataFrame,
    handler: Callable[[_ExchangeContext, pa.Table], pa.Table],
    step: _ExchangeContext,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by address and apply ``handler`` to each group.

    The partition count is explicit because AQE cannot tell that these tasks are expensive for their input size.
    """
    shuffle_partitions = get_shuffle_partitions(parcels.sparkSession)
    n_tasks = min(
        max(shuffle_partitions, step.routing.n_shards), 4 * shuffle_partitions
    )
    return (
        parcels.repartition(n_tasks, "address")
        .groupBy("address")
        .applyInArrow(bind_group_function(handler, step), schema)
    )


def _plan_shards(texts: DataFrame, shard_tokens: int) -> _ShardRouting:
    """Plan shards from token and frequent-word counts so that no context fills more than a quarter of a shard."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = split_words(batch["text"], lower=True)
            counts = np.bincount(words.codes)
            frequent = np.flatnonzero(
                counts * _FREQUENT_WORD_DIVISOR >= len(words.codes)
            )
            hashes = hash_strings(words.vocabulary.take(frequent)).view(np.int64)
            yield pa.record_batch({"word": hashes, "n": counts[frequent]})
            n_rare_tokens = len(words.codes) - counts[frequent].sum()
            yield pa.record_batch(
                {"word": [_BOUNDARY, None], "n": [len(batch), n_rare_tokens]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word bigint, n bigint"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_tokens, n_texts = counts.selectExpr(
        "nvl(sum(n), 1)", f"nvl(sum(n) FILTER (WHERE word = {_BOUNDARY}), 0)"
    ).first()
    frequent = (
        counts.filter(f"word != {_BOUNDARY}")
        .orderBy(F.desc("n"), "word")
        .limit(2**_NUMBER_BITS - 1)
        .toArrow()
    )

    def compute_fanout(count):
        return 4 * (count + n_tokens // _FREQUENT_WORD_DIVISOR) // shard_tokens + 1

    words = np.append(_BOUNDARY, frequent["word"].to_numpy()).view(np.uint64)
    fanouts = compute_fanout(np.append(n_texts, frequent["n"].to_numpy())).astype(
        np.uint32
    )
    return _ShardRouting(
        -(-n_tokens // shard_tokens),
        words,
        fanouts,
        compute_fanout(n_tokens >> _NUMBER_BITS),
    )


def _count_blocks(
    step: _ExchangeContext, max_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", max_bytes=max_bytes):
        yield from _count_block(step, batch).to_batches()


def _count_block(step: _ExchangeContext, batch: pa.RecordBatch) -> pa.Table:
    """Emit a block's n-grams (target word first) and counts to their shards, and save the n-gram-to-document index."""
    doc_ids, is_training = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("doc_id", "learns")
    )
    keys, columns, ngram_ids, doc_indices = _distinct_grams(batch["text"], step)
    # Group frequent words together within each message to improve compression.
    shard_ids = step.routing.shard(keys, *columns[:2])
    is_rare = _is_rare(keys).astype(np.uint8)
    shard_order = sort_order(
        pack_pair_keys(shard_ids, 2 * is_rare[columns[1]] + is_rare[columns[0]])
    )
    ranks = np.empty(len(shard_order), np.int32)
    ranks[shard_order] = np.arange(len(shard_order), dtype=np.int32)
    ngram_ids = ranks[ngram_ids]
    block_id = xxhash.xxh3_64_intdigest(doc_ids) >> 1
    save_arrays(
        step.file("block", block_id),
        [doc_ids, np.bincount(ngram_ids), doc_indices[sort_order(ngram_ids)]],
    )
    counts = np.bincount(ngram_ids[is_training[doc_indices]], minlength=len(ranks))
    return pack_messages(
        "grams",
        block_id,
        shard_ids[shard_order],
        [counts, *(keys[column[shard_order]] for column in columns)],
    )


def _distinct_grams(
    texts: pa.Array, step: _ExchangeContext
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Return word keys, distinct n-grams as columns of key indices, and each token's n-gram id and text index."""
    words = split_words(texts, lower=True)
    order = step.model.order
    keys = np.append(step.routing.keys(words.vocabulary), np.uint64(_BOUNDARY))
    n_tokens = words.lengths + 1
    key_codes, key_indices = factorize(keys)
    padded = key_codes[
        np.insert(words.codes, np.repeat(words.offsets, order), len(keys) - 1)
    ]
    positions = concat_ranges(
        words.offsets[:-1] + order * np.arange(1, len(texts) + 1), n_tokens
    )
    ngram_ids = padded[positions]
    for lag in range(1, order):
        ngram_ids, unique_indices = factorize(
            pack_pair_keys(padded[positions - lag], ngram_ids)
        )
    return (
        keys[key_indices],
        [padded[positions[unique_indices] - lag] for lag in range(order)],
        ngram_ids,
        lengths_to_segment_ids(n_tokens),
    )


def _build_shard_arrays(step: _ExchangeContext, parcels: pa.Table) -> list[np.ndarray]:
    """Assign dense ids to a shard's words, restaurants and dishes. See ``_Shard`` for the array layout."""
    block_ids, table = unpack_messages(parcels, "grams", 1 + step.model.order)
    counts = table[0]
    columns = table[1:].view(np.uint64)
    dish_ids, dish_rows = factorize(columns[0])
    word_keys = columns[0, dish_rows]
    level_arrays = []
    restaurant_keys = []
    for depth in range(1, step.model.order):
        context_keys = combine_hashes(*columns[1 : depth + 1], np.uint64(depth))
        restaurant_ids, restaurant_rows = factorize(context_keys)
        parent_ids, (dish_ids, dish_rows) = dish_ids, factorize(
            pack_pair_keys(restaurant_ids, dish_ids)
        )
        split_ids = np.flatnonzero(step.routing.fanout(columns[1, restaurant_rows]) > 1)
        level_arrays += [
            np.bincount(restaurant_ids[dish_rows]),
            parent_ids[dish_rows],
            split_ids,
        ]
        restaurant_keys.append(context_keys[restaurant_rows[split_ids]])
    customers = sum_by_code(dish_ids, counts, len(dish_rows))
    return [
        block_ids,
        dish_ids,
        customers,
        word_keys,
        np.concatenate(restaurant_keys),
        *level_arrays,
    ]


class _Shard:
    """A shard's n-grams as a Chinese restaurant franchise, with the word and restaurant keys used by the reducers.

    ``blocks`` and ``dish_of`` map each received n-gram to its source block and its dish id.
    """

    def __init__(self, step: _ExchangeContext, parcels: pa.Table):
        self.number = parcels["address"][0].as_py()
        self._step = step
        if step.root:
            arrays = load_arrays(step.file("shard", self.number))
        else:
            save_arrays(
                step.file("shard", self.number),
                arrays := _build_shard_arrays(step, parcels),
            )
        (
            self.blocks,
            self.dish_of,
            customers,
            self.word_keys,
            self.restaurant_keys,
            *level_arrays,
        ) = arrays
        priors = zip(step.model.discounts, step.model.strengths)
        self._dealt = level_arrays[2::3]
        levels = [Level(*next(priors), *np.zeros((2, len(self.word_keys)), np.int64))]
        for prior, dishes_per_restaurant, parent_ids in zip(
            priors, level_arrays[::3], level_arrays[1::3]
        ):
            levels.append(
                Level(*prior, lengths_to_segment_ids(dishes_per_restaurant), parent_ids)
            )

        self.word_of = np.arange(len(customers))
        for level in levels[:0:-1]:
            self.word_of = level.parent[self.word_of]
        self.word_counts = sum_by_code(self.word_of, customers, len(self.word_keys))
        self.franchise = Franchise(
            levels, customers, base=1 / (np.count_nonzero(self.word_counts) + 1)
        )

    def own_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the current local counts: root customers per dish, and customers and tables per split restaurant."""
        root, *levels = self.franchise.levels
        totals = [
            np.array(level.own_totals())[:, split_ids]
            for level, split_ids in zip(levels, self._dealt)
        ]
        return root.customers - root.guests, np.hstack(totals)

    def restore(self, replies: pa.Table, exchange: int) -> Iterator[None]:
        """Load each saved sample of an exchange and merge in the other shards' counts, yielding after each."""
        totals, (root, *levels) = self._step.root, self.franchise.levels
        n_samples = len(totals.customers)
        self.corpus_counts, *word_stats = self._answers(
            replies, "words", self.word_keys, 1 + 2 * n_samples
        )
        restaurant_stats = self._answers(
            replies, "restaurants", self.restaurant_keys, 2 * n_samples
        )
        self.franchise.base = 1 / (totals.n_words + 1)
        for sample in range(n_samples):
            self.franchise.seat(
                load_arrays(self._step.file("seating", self.number, exchange, sample))
            )
            local_customers, local_totals = self.own_counts()
            root.customers, root.tables = (
                word_stats[sample],
                word_stats[n_samples + sample],
            )
            root.guests = root.customers - local_customers
            root.outside_customers[:] = totals.customers[sample] - root.customers.sum()
            root.outside_tables[:] = totals.tables[sample] - root.tables.sum()
            remote_totals = restaurant_stats[2 * sample : 2 * sample + 2] - local_totals
            level_offsets = lengths_to_offsets(
                [len(split_ids) for split_ids in self._dealt]
            )[1:-1]
            for level, split_ids, counts in zip(
                levels, self._dealt, np.split(remote_totals, level_offsets, axis=1)
            ):
                level.outside_customers[split_ids], level.outside_tables[split_ids] = (
                    counts
                )
            yield

    def _answers(
        self, replies: pa.Table, kind: str, keys: np.ndarray, n_columns: int
    ) -> np.ndarray:
        """Unpack the reducers' replies, which arrive in report order, and reorder them to match ``keys``."""
        counts = np.empty((n_columns, len(keys)), np.int64)
        counts[:, self._step.routing.ledgers(keys)[1]] = unpack_messages(
            replies, kind, n_columns
        )[1]
        return counts


def _run_gibbs_sweeps(step: _ExchangeContext, parcels: pa.Table) -> pa.Table:
    """Run a shard's sweeps from its n-grams or the latest reducer replies. Save and report the retained samples."""
    shard = _Shard(step, parcels)
    if step.root:
        next(shard.restore(parcels, step.exchange - 1))
    rng = step.dice(0, shard.number)
    word_stats = [shard.word_counts]
    restaurant_stats = []
    for sample in range(step.n_samples - step.model.sweeps, step.n_samples):
        shard.franchise.sweep(rng, recentre=sample < 0)
        if sample >= 0:
            customers, totals = shard.own_counts()
            word_stats.append(customers)
            restaurant_stats.extend(totals)
            tables = (level.tables for level in shard.franchise.levels[1:])
            save_arrays(
                step.file("seating", shard.number, step.exchange, sample), tables
            )

    def pack_report(kind: str, keys: np.ndarray, columns: list[np.ndarray]) -> pa.Table:
        reducer_ids, order = step.routing.ledgers(keys)
        return pack_messages(
            kind,
            shard.number,
            reducer_ids,
            [column[order] for column in (keys, *columns)],
        )

    reports = pack_report("words", shard.word_keys, word_stats), pack_report(
        "restaurants", shard.restaurant_keys, restaurant_stats
    )
    return pa.concat_tables(reports)


def _synchronize_counts(
    reports: DataFrame, step: _ExchangeContext
) -> tuple[DataFrame, _RootTotals]:
    """Materialize the reducers' replies and aggregate the root totals."""
    replies = materialize(
        _process_messages(
            reports, _reconcile_counts, step, f"{MESSAGE_SCHEMA}, totals array<bigint>"
        )
    )
    sums = (
        F.zeroifnull(F.sum(F.col("totals")[index]))
        for index in range(2 + 2 * step.n_samples)
    )
    n_tokens, n_words, *root_counts = replies.agg(*sums).first()
    return replies.drop("totals"), _RootTotals(
        n_tokens, n_words, root_counts[: step.n_samples], root_counts[step.n_samples :]
    )


def _reconcile_counts(step: _ExchangeContext, reports: pa.Table) -> pa.Table:
    """Sum the shard reports by key and return one reducer's replies, with its totals in the first row."""
    reducer_id = reports["address"][0].as_py()
    model = step.model
    replies = []
    for kind, n_columns in (
        ("restaurants", 2 * step.n_samples),
        ("words", 1 + step.n_samples),
    ):
        shard_ids, (keys, *columns) = unpack_messages(reports, kind, 1 + n_columns)
        codes, unique_indices = factorize(keys)
        sums = np.array(
            [sum_by_code(codes, column, len(unique_indices)) for column in columns]
        )
        if kind == "words":
            prior = model.discounts[0], model.strengths[0]
            tables = sample_root_table_counts(
                sums[1:],
                *prior,
                step.routing.n_ledgers,
                model.sweeps,
                step.dice(1, reducer_id),
            )
            sums = np.vstack([sums, tables])
        replies.append(
            pack_messages(
                kind, reducer_id, shard_ids, [column[codes] for column in sums]
            )
        )
    totals = [sums[0].sum(), np.count_nonzero(sums[0]), *sums[1:].sum(axis=1)]
    replies = pa.concat_tables(replies)
    return replies.append_column(
        "totals", pa.array([totals] + [None] * (len(replies) - 1))
    )


def _predict(step: _ExchangeContext, replies: pa.Table) -> pa.Table:
    """Send each block the quantized negative log of its n-grams' mean probabilities, and their target word counts."""
    shard = _Shard(step, replies)
    prob_sums = sum(
        shard.franchise.probabilities(step.model.order - 1)
        for _ in shard.restore(replies, step.exchange)
    )
    neg_log_probs = np.rint(-np.log10(prob_sums / step.n_samples) * _LOG_STEPS).astype(
        np.uint32
    )
    predictions = [
        values[shard.dish_of]
        for values in (neg_log_probs, shard.corpus_counts[shard.word_of])
    ]
    return pack_messages("answers", shard.number, shard.blocks, predictions)


def _aggregate_document_scores(step: _ExchangeContext, answers: pa.Table) -> pa.Table:
    doc_ids, occurrences, doc_indices = load_arrays(
        step.file("block", answers["address"][0].as_py())
    )
    (neg_log_probs, counts), ngram_ids = unpack_messages(answers, "answers", 2)[
        1
    ], lengths_to_segment_ids(occurrences)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values[ngram_ids])

    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": np.bincount(doc_indices),
            "n_known": sum_by_document(counts > 0).astype(np.int64),
            "base_score": sum_by_document(
                np.log10((counts + 1) / (step.root.n_tokens + step.root.n_words + 1))
            ),
            "score": -sum_by_document(neg_log_probs) / _LOG_STEPS,
        }
    )
