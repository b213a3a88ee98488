"""Per-shard Gibbs sampling for a hierarchical Pitman-Yor language model (Teh, 2006).

This module uses Chinese restaurant process terminology: each context is a restaurant, and each
n-gram is a dish in its context's restaurant. Each table contributes one customer to the parent
restaurant, whose context is one word shorter. The root models unigrams, with a uniform base
distribution over the vocabulary plus one unknown word.

Predictions depend on a seating arrangement only through the table count of each dish, so those
counts are the sampler state. Given one auxiliary gamma variable per restaurant and each word's
probability in the parent, all dishes are independent, and a blocked Gibbs sweep resamples them at
once. All randomness is derived by hashing keys, so shards draw identical values for shared keys
without communicating.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from tallyfit.llm.packets import distinct, sum_by
from tallyfit.llm.words import combine_hashes, hash_integers, mix64

# Up to this many customers, a dish's table count is sampled exactly using Stirling numbers.
MAX_EXACT_CUSTOMERS = 256
# Sample dishes in blocks of about this many customers so the arrays fit in the CPU cache.
_BLOCK_CUSTOMERS = 2**18

_FOR_TABLES, _FOR_RESTAURANT, _FOR_SHARE = range(3)
_ROOT_KEY = np.ones(1, np.int64)


class Seats(NamedTuple):
    """Customer and table counts for a set of dishes or restaurants, with one row per chain."""

    customers: np.ndarray
    tables: np.ndarray

    def take(self, indices: np.ndarray) -> "Seats":
        return Seats(self.customers.take(indices, 1), self.tables.take(indices, 1))


class RootCounts(NamedTuple):
    """Aggregate counts for the root (unigram) restaurant."""

    n_words: int
    n_tokens: int
    seats: Seats

    @property
    def base(self) -> float:
        return 1 / (self.n_words + 1)


@dataclass(frozen=True)
class PitmanYor:
    """An n-gram model of order ``order``, sampled with ``chains`` chains of ``sweeps`` sweeps."""

    order: int = 2
    discount: float = 0.8
    strength: float = 10.0
    chains: int = 3
    sweeps: int = 4
    seed: int = 0

    def __post_init__(self):
        if self.order < 2 or not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError("need order >= 2, 0 < discount < 1 and strength > 0")
        if self.chains < 1 or self.sweeps < 1:
            raise ValueError("need at least one chain and one sweep")

    def back_off(self, restaurants: Seats) -> np.ndarray:
        """Return the back-off weight: the probability that the next customer starts a new table."""
        new_table_weight = self.strength + self.discount * restaurants.tables
        return new_table_weight / (self.strength + restaurants.customers)

    def predictive(
        self, dishes: Seats, restaurants: Seats, parent_probs: np.ndarray | float
    ):
        """Return each dish's predictive probability, given its probability in the parent."""
        discounted = dishes.customers - self.discount * dishes.tables
        discounted /= self.strength + restaurants.customers
        return discounted + self.back_off(restaurants) * parent_probs

    def opening_rates(
        self, keys: np.ndarray, tables: np.ndarray, sweep: int
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable, which sets its rate of new tables."""
        shape = self.strength / self.discount + tables
        return self.discount * draw_gamma(
            shape, self._noise(keys, sweep, _FOR_RESTAURANT)
        )

    def shares(
        self, keys: np.ndarray, means: np.ndarray, restaurants: Seats, sweep: int
    ) -> np.ndarray:
        """Sample each dish's probability within its restaurant, around its predictive mean."""
        concentration = self.strength + restaurants.customers
        gamma_draws = draw_gamma(
            means * concentration, self._noise(keys, sweep, _FOR_SHARE)
        )
        return gamma_draws / (gamma_draws + (1 - means) * concentration)

    def tables(
        self, keys: np.ndarray, customers: np.ndarray, rates: np.ndarray, sweep: int
    ) -> np.ndarray:
        """Sample the table count of each dish."""
        tables = np.ones_like(customers)
        to_sample = np.flatnonzero(customers.max(axis=0) > 1)
        inputs = (
            np.broadcast_to(array, tables.shape).take(to_sample, 1)
            for array in (customers, rates)
        )
        noise = self._noise(keys[to_sample], sweep, _FOR_TABLES)
        draws = draw_table_counts(*map(np.ravel, (*inputs, noise)), self.discount)
        tables[:, to_sample] = draws.reshape(noise.shape)
        return tables

    def root_tables(
        self,
        word_keys: np.ndarray,
        customers: np.ndarray,
        previous_root: RootCounts | None,
        sweep: int,
    ) -> np.ndarray:
        """Resample unigram table counts given the previous root totals, or initialize them to 1."""
        if previous_root is None:
            return np.ones_like(customers)
        rates = (
            self.opening_rates(_ROOT_KEY, previous_root.seats.tables, sweep)
            * previous_root.base
        )
        return self.tables(word_keys, customers, rates, sweep)

    def _noise(self, keys: np.ndarray, sweep: int, stream_id: int) -> np.ndarray:
        return hash_integers(
            keys,
            hash_integers(np.arange(self.chains)[:, None], self.seed, sweep, stream_id),
        )


def compute_ngram_keys(
    columns: list[np.ndarray],
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return even keys for n-grams of 1 to n tokens, and odd keys for contexts of 1 to n - 1.

    ``columns`` holds the hashes of the predicted tokens, followed by those at lag 1, 2 and so on.
    """
    ngram_keys, context_keys = [columns[0] & -2], []
    for lagged_tokens in columns[1:]:
        context_keys.append(combine_hashes(*context_keys[-1:], lagged_tokens) | 1)
        ngram_keys.append(combine_hashes(context_keys[-1], columns[0]) & -2)
    return ngram_keys, context_keys


class _NgramLevel(NamedTuple):
    """The distinct n-grams of one order, with indices into the next lower order and ``keys``."""

    dishes: np.ndarray
    counts: np.ndarray
    parents: np.ndarray
    restaurants: np.ndarray


class Shard:
    """The n-grams whose last two tokens hash to one shard, with all their lower-order suffixes.

    A restaurant's dishes are spread over all shards, so no context is too large for a task. A shard
    depends on the others only for the totals of its ``keys``: its words, then its contexts.
    """

    def __init__(self, model: PitmanYor, grams: np.ndarray, counts: np.ndarray):
        self._model, self._levels = model, []
        ngrams, contexts = compute_ngram_keys(list(grams))
        unique_indices, parent_ids = distinct(ngrams[0])
        keys = [ngrams[0][unique_indices]]
        self._words = np.arange(len(unique_indices))
        for ngram_keys, context_keys in zip(ngrams[1:], contexts):
            is_highest_order = ngram_keys is ngrams[-1]
            unique_indices, group_ids = (
                [np.arange(len(counts))] * 2
                if is_highest_order
                else distinct(ngram_keys)
            )
            context_indices, restaurants = distinct(context_keys[unique_indices])
            restaurants += sum(map(len, keys))
            keys.append(context_keys[unique_indices[context_indices]])
            level = _NgramLevel(
                ngram_keys[unique_indices],
                sum_by(group_ids, counts),
                parent_ids[unique_indices],
                restaurants,
            )
            self._levels.append(level)
            parent_ids = group_ids
        self.keys = np.concatenate(keys)

    def seat(self, tables: np.ndarray | None) -> Self:
        """Restore the state returned by ``tables()``, or initialize from asymptotic estimates."""
        if tables is None:
            discount = self._model.discount
            self._seat(lambda _, customers: _estimate_table_counts(customers, discount))
        else:
            tables_by_level = np.hsplit(
                tables, np.cumsum([len(level.dishes) for level in self._levels])
            )
            self._seat(lambda depth, _: tables_by_level[depth])
        return self

    def _seat(self, get_table_counts: Callable[[int, np.ndarray], np.ndarray]) -> None:
        """Set counts from the highest order down, adding one parent customer per table."""
        customers, self._seats = (
            np.tile(self._levels[-1].counts, (self._model.chains, 1)),
            [],
        )
        for depth, level in reversed(list(enumerate(self._levels))):
            self._seats.insert(0, Seats(customers, get_table_counts(depth, customers)))
            customers = sum_by(level.parents, self._seats[0].tables) if depth else None

    def tables(self) -> np.ndarray:
        """Return the table count of every dish, per chain."""
        return np.hstack([seats.tables for seats in self._seats])

    def uses(self) -> np.ndarray:
        """Count the occurrences of each key in this shard's n-grams."""
        word_counts = sum_by(
            self._levels[0].parents, self._levels[0].counts, len(self.keys)
        )
        return word_counts + sum(
            sum_by(level.restaurants, level.counts, len(self.keys))
            for level in self._levels
        )

    def totals(self) -> Seats:
        """Return this shard's partial totals for each key, excluding unigram table counts."""
        customers = sum_by(
            self._levels[0].parents, self._seats[0].tables, len(self.keys)
        )
        tables = np.zeros_like(customers)
        for level, seats in zip(self._levels, self._seats):
            customers += sum_by(level.restaurants, seats.customers, len(self.keys))
            tables += sum_by(level.restaurants, seats.tables, len(self.keys))
        return Seats(customers, tables)

    def reseat(self, totals: Seats, root: RootCounts, sweep: int) -> None:
        """Run one Gibbs sweep: sample parent probabilities top-down, then table counts bottom-up."""
        model = self._model
        n_words = len(self._words)
        rates = []
        means = model.predictive(totals.take(self._words), root.seats, root.base)
        probs = model.shares(self.keys[:n_words], means, root.seats, sweep)
        new_table_rates = model.opening_rates(
            self.keys[n_words:], totals.tables[:, n_words:], sweep
        )
        for level, seats in zip(self._levels, self._seats):
            parent_probs = probs.take(level.parents, 1)
            rates.append(
                new_table_rates.take(level.restaurants - n_words, 1) * parent_probs
            )
            if level is not self._levels[-1]:
                restaurants = totals.take(level.restaurants)
                means = model.predictive(seats, restaurants, parent_probs)
                probs = model.shares(level.dishes, means, restaurants, sweep)
        self._seat(
            lambda depth, customers: model.tables(
                self._levels[depth].dishes, customers, rates[depth], sweep
            )
        )

    def gains(
        self, totals: Seats, root: RootCounts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's key, count and log10(probability / back-off probability).

        Both probabilities are predictive probabilities averaged over the chains.
        """
        model, gains = self._model, []
        probs = model.predictive(totals.take(self._words), root.seats, root.base)
        back_off = model.back_off(totals)
        normalizer = 1 / (model.strength + totals.customers)
        for level, seats in zip(self._levels, self._seats):
            back_off_probs = (
                back_off.mean(axis=0)[level.restaurants]
                * probs.mean(axis=0)[level.parents]
            )
            # Equivalent to ``predictive``, but computed in place and per chain to save memory.
            probs = probs.take(level.parents, 1)
            for chain, chain_probs in enumerate(probs):
                discounted = (
                    seats.customers[chain] - model.discount * seats.tables[chain]
                )
                chain_probs *= back_off[chain][level.restaurants]
                chain_probs += discounted * normalizer[chain][level.restaurants]
            gains.append(
                (
                    level.dishes,
                    level.counts,
                    np.log10(probs.mean(axis=0) / back_off_probs),
                )
            )
        return tuple(map(np.concatenate, zip(*gains)))


def _estimate_table_counts(customers: np.ndarray, discount: float) -> np.ndarray:
    tables = customers.copy()
    has_multiple = customers > 1
    tables[has_multiple] = np.rint(customers[has_multiple] ** discount)
    return tables


def _draw_uniform(noise: np.ndarray) -> np.ndarray:
    return ((noise >> 12) + 0.5) * 2.0**-52 + 0.5


def _draw_normal(noise: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_draw_uniform(noise))) * np.cos(
        2 * np.pi * _draw_uniform(mix64(noise))
    )


def draw_gamma(shape: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Draw gamma variates deterministically from ``noise`` using the Marsaglia-Tsang method."""
    shapes = np.broadcast_to(shape, noise.shape).ravel()
    state = noise.ravel()
    # Sampling with shape + 1 and scaling down also handles shapes below 1.
    draws = np.maximum(_draw_uniform(state) ** (1 / shapes), 1e-300)
    pending = np.arange(len(draws))
    while len(pending):
        state = hash_integers(state, 1)
        shifted_shape = shapes[pending] + 2 / 3
        normal = _draw_normal(state)
        cube = np.maximum(1 + normal / np.sqrt(9 * shifted_shape), 1e-100) ** 3
        log_threshold = normal**2 / 2 + shifted_shape * (1 - cube + np.log(cube))
        accepted = np.log(_draw_uniform(hash_integers(state, 2))) < log_threshold
        draws[pending[accepted]] *= (shifted_shape * cube)[accepted]
        pending = pending[~accepted]
        state = state[~accepted]
    return draws.reshape(noise.shape)


def draw_table_counts(
    customers: np.ndarray, rates: np.ndarray, noise: np.ndarray, discount: float
) -> np.ndarray:
    """Sample table counts ``t`` weighted by ``rate ** t`` times the generalized Stirling number."""
    tables = np.minimum(customers, 1)
    approx_indices = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[approx_indices] = _draw_table_counts_approx(
        customers[approx_indices],
        rates[approx_indices],
        noise[approx_indices],
        discount,
    )

    exact_indices = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_indices = exact_indices[
        np.argsort(-customers[exact_indices].astype(np.int16), kind="stable")
    ]
    sizes = customers[exact_indices]
    rates = rates[exact_indices]
    quantiles = _draw_uniform(noise[exact_indices])
    block_ids = np.cumsum(sizes) // _BLOCK_CUSTOMERS
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(exact_indices)]
    ):
        block = slice(start, end)
        tables[exact_indices[block]] = _draw_table_counts_exact(
            sizes[block], rates[block], quantiles[block], discount
        )
    return tables


def _draw_table_counts_exact(
    sizes: np.ndarray, rates: np.ndarray, quantiles: np.ndarray, discount: float
) -> np.ndarray:
    """Evaluate the table count's inverse CDF at ``quantiles``. ``sizes`` must be descending."""
    ratios = _stirling_ratios(discount)
    active_counts = np.searchsorted(-sizes, -np.arange(2, sizes[0] + 1), "right")
    # Forward pass: compute P(tables < t | tables <= t) for dishes with at least t customers.
    prob, cdf_ratios = np.ones(len(sizes)), []
    for n_tables, n_dishes in enumerate(active_counts.tolist(), 2):
        prob = prob[:n_dishes]
        prob *= rates[:n_dishes]
        prob *= ratios[n_tables].take(sizes[:n_dishes])
        cdf_ratios.append(np.reciprocal(1 + prob))
        prob *= cdf_ratios[-1]
    # Backward pass: count the values of t for which P(tables < t) is below the quantile.
    cdf = np.ones(len(sizes))
    draws = np.ones(len(sizes), np.int16)
    for cdf_ratio in reversed(cdf_ratios):
        active = slice(len(cdf_ratio))
        cdf[active] *= cdf_ratio
        draws[active] += cdf[active] < quantiles[active]
    return draws


@cache
def _stirling_ratios(discount: float) -> np.ndarray:
    """Return the Stirling number ratios ``S(c, t) / S(c, t - 1)``, indexed by ``[t, c]``."""
    log_weights = _log_stirling(MAX_EXACT_CUSTOMERS, discount).T
    ratios = np.zeros(log_weights.shape)
    for tables in range(2, len(log_weights)):
        ratios[tables, tables:] = np.exp(
            log_weights[tables, tables:] - log_weights[tables - 1, tables:]
        )
    return ratios


def _log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return the log generalized Stirling numbers, indexed by ``[customers, tables]``."""
    log_weights = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_weights[1, 1] = 0
    for n in range(1, max_customers):
        existing_table_term = log_weights[n, : n + 1] + np.log(
            n - discount * np.arange(n + 1)
        )
        log_weights[n + 1, 1 : n + 1] = np.logaddexp(
            existing_table_term[1:], log_weights[n, :n]
        )
        log_weights[n + 1, n + 1] = 0
    return log_weights


def _draw_table_counts_approx(
    customers: np.ndarray, rates: np.ndarray, noise: np.ndarray, discount: float
) -> np.ndarray:
    """Sample table counts from a normal approximation with saddle-point moment estimates."""
    n_remaining = customers - 1
    low = np.full(len(n_remaining), -200.0)
    high = np.zeros(len(n_remaining))
    for _ in range(50):
        middle = (low + high) / 2
        exceeds_target = (
            rates * -np.expm1(middle) * np.exp((discount - 1) * middle) > n_remaining
        )
        low = np.where(exceeds_target, middle, low)
        high = np.where(exceeds_target, high, middle)
    mean = rates / discount * -np.expm1(discount * low)
    variance = np.maximum(mean - n_remaining / (1 + (1 - discount) * np.expm1(-low)), 0)
    return 1 + np.clip(
        np.rint(mean + np.sqrt(variance) * _draw_normal(noise)), 0, n_remaining
    )
