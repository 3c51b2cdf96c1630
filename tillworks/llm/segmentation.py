"""SentencePiece encoding by sampling distinct segmentations, and decoding.

Adding Gumbel noise to the log probability of every path through a text's lattice and taking the
top k paths samples them without replacement (Kool et al., "Stochastic Beams and Where to Find
Them", 2019). An A* search finds those paths without enumerating the others (Maddison et al., "A*
Sampling", 2014). Its frontier holds disjoint sets of paths. The backward pass gives the exact
probability of each set, so the set's maximum perturbed score can be sampled directly.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from tillworks.functions.columns import ColumnOrName
from tillworks.llm.corpus import null_to_empty
from tillworks.llm.lattice import Lattice, Units, split_units
from tillworks.llm.pieces import Vocabulary
from tillworks.llm.tasks import Batches, map_slices, slice_bounds
from tillworks.workers import enable_pickle_by_value

_SAMPLES_SCHEMA = """doc_id long, sample int, ids array<int>,
    log_probability double, log_inclusion double, round_trips boolean"""
_LATTICE_BYTES = 3 * 1024 * 1024
_SEARCH_BYTES = 512 * 1024
_STEPS_PER_BATCH = 256
# Upper bound on a Gumbel variate generated from a 53-bit uniform variate.
_MAX_GUMBEL_NOISE = 37
# Zipf-Mandelbrot offset, which keeps the top ranks from dominating the probability mass.
_RANK_OFFSET = 2.7


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    k: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `k` distinct encodings of each full `text`, one per row, without a shuffle.

    A segmentation's probability is proportional to the product of its pieces' probabilities, raised
    to the power `alpha`. The noise depends only on `seed` and `doc_id`, so samples are the same
    across task retries, partitionings and duplicate rows. The columns after `doc_id` are:

    - `sample`: 1 to `k`, in sampling order. A text with fewer segmentations returns all of them,
      and a null or empty text returns one row with no ids.
    - `ids`, and the `log_probability` of that segmentation.
    - `log_inclusion`: the log probability of being in the top `k`, given the highest excluded
      perturbed score. Weighting samples by probability / inclusion gives unbiased estimates.
    - `round_trips`: whether decoding `ids` reproduces the text exactly.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    log_weights = alpha * piece_log_probabilities(vocabulary)

    def encode(slices: Batches) -> Iterator[list]:
        for batch in slices:
            yield from _encode_batch(batch, vocabulary, log_weights, k)

    rng_key = xxhash64(lit(seed), "doc_id").alias("key")
    texts_df = docs.select("doc_id", null_to_empty("text").alias("text"), rng_key)
    return map_slices(texts_df, encode, _SAMPLES_SCHEMA, _LATTICE_BYTES)


def decode_ids(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text; return null for a null array or an invalid id."""
    enable_pickle_by_value()

    @arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return pa.array(vocabulary.decode(sequences), pa.string())

    return decode(ids)


def piece_log_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Return unigram scores as is, or Zipf log probabilities for BPE, whose scores are only ranks.

    Byte-fallback tokens get the probability of the rarest piece.
    """
    scores = vocabulary.scores[vocabulary.is_text]
    if np.all(scores == np.round(scores)):
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = 1 / (ranks + _RANK_OFFSET)
        scores = np.log(weights / weights.sum())
    log_probabilities = np.full(len(vocabulary), scores.min())
    log_probabilities[vocabulary.is_text] = scores
    return log_probabilities


class _LatticeSampler:
    """Samples lattice paths by random walk, each with its exact probability."""

    def __init__(self, lattice: Lattice, log_weights: np.ndarray):
        self.lattice = lattice
        backward_scores = lattice.backward(log_weights)
        self.log_chance = log_weights[lattice.piece]
        self.log_chance += backward_scores[lattice.target]
        self.log_chance -= np.repeat(backward_scores, lattice.degree)
        self._cumulative = np.exp(self.log_chance, dtype=np.float32)
        for edges in lattice.later_edges():
            self._cumulative[edges] += self._cumulative[edges - 1]
        self._cumulative[
            (lattice.first_edge + lattice.degree - 1)[lattice.degree > 0]
        ] = np.inf

    def walk_all(self, units: Units, uniforms: np.ndarray) -> np.ndarray:
        """Sample all units at once. Return the edge chosen at each byte, or -1 inside a piece."""
        lattice = self.lattice
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        nodes = lattice.entries[units.kinds]
        offsets = units.starts - nodes
        while len(nodes):
            positions = nodes + offsets
            edges = lattice.first_edge[nodes]
            draws = uniforms[positions]
            pending = np.flatnonzero(draws >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self._cumulative[edges[pending]]]
            sampled_edges[positions] = edges
            nodes = lattice.target[edges].astype(np.int64)
            active = np.flatnonzero(lattice.degree[nodes] > 0)
            nodes, offsets = nodes[active], offsets[active]
        return sampled_edges

    def alternatives(self, node: int, excluded: tuple[int, ...] = ()) -> list[int]:
        """Return the node's outgoing edges that are not in `excluded`."""
        first = self.lattice.first_edge[node]
        return [
            e
            for e in range(first, first + self.lattice.degree[node])
            if e not in excluded
        ]

    def detour(self, excluded: tuple[int, ...], rng: np.random.Generator) -> list[int]:
        """Sample a path that avoids the `excluded` edges, from their source to the unit's end."""
        edges = []
        candidates = self.alternatives(self.lattice.source[excluded[0]], excluded)
        while candidates:
            perturbed = self.log_chance[candidates] + rng.gumbel(size=len(candidates))
            edges.append(candidates[perturbed.argmax()])
            candidates = self.alternatives(self.lattice.target[edges[-1]])
        return edges


class _PathSet(NamedTuple):
    """Paths that share the first `steps` edges of path `parent`, then avoid the `barred` edges."""

    # The set's maximum perturbed score, negated for use in a min-heap.
    cost: float
    parent: int
    steps: int
    barred: tuple[int, ...]


def _find_top_paths(
    sampler: _LatticeSampler, walks: list[np.ndarray], rng: np.random.Generator
) -> tuple[list[np.ndarray], float]:
    """Return one text's top paths by perturbed score, and the highest excluded score.

    The best path in a set is an ordinary sample from that set, regardless of its score. Units are
    independent, so after the unit where it diverges, the n-th path reuses the n-th of `walks`.
    """
    lattice = sampler.lattice
    paths: list[np.ndarray] = []
    frontier = [_PathSet(-rng.gumbel(), 0, 0, ())]
    while frontier and len(paths) < len(walks):
        best = heapq.heappop(frontier)
        prefix = np.empty(0, np.int64)
        if best.barred:
            prefix = np.append(
                paths[best.parent][: best.steps], sampler.detour(best.barred, rng)
            )
        suffix = walks[len(paths)][
            (lattice.target[prefix] - lattice.source[prefix]).sum() :
        ]
        path = np.concatenate([prefix, suffix.compress(suffix >= 0)])
        for subset in _partition_path_set(
            best, path, len(paths), len(walks) - len(paths), sampler, rng
        ):
            heapq.heappush(frontier, subset)
        paths.append(path)
    return paths, -frontier[0].cost if frontier else -math.inf


def _partition_path_set(
    path_set: _PathSet,
    path: np.ndarray,
    path_index: int,
    limit: int,
    sampler: _LatticeSampler,
    rng: np.random.Generator,
) -> Iterator[_PathSet]:
    """Partition `path_set` minus its best `path` by divergence point; yield the top subsets."""
    best: list[tuple[float, int]] = []
    prefix_log_prob = sampler.log_chance[path[: path_set.steps]].sum()
    for start in range(path_set.steps, len(path), _STEPS_PER_BATCH):
        # Later subsets are less likely than this prefix, so even maximum noise cannot close the gap.
        if len(best) == limit and best[-1][0] > prefix_log_prob + _MAX_GUMBEL_NOISE:
            break
        edge_log_probs = sampler.log_chance[path[start : start + _STEPS_PER_BATCH]]
        cumulative_log_probs = prefix_log_prob + np.cumsum(edge_log_probs)
        branch_probs = -np.expm1(edge_log_probs)
        if start == path_set.steps and path_set.barred:
            excluded = (*path_set.barred, path[start])
            allowed_edges = sampler.alternatives(
                sampler.lattice.source[path[start]], excluded
            )
            branch_probs[0] = np.exp(sampler.log_chance[allowed_edges]).sum()
        (branches,) = np.nonzero(branch_probs > 0)
        scores = (cumulative_log_probs - edge_log_probs)[branches] + np.log(
            branch_probs[branches]
        )
        scores += rng.gumbel(size=len(branches))
        top = np.argsort(scores)[-limit:]
        best = heapq.nlargest(
            limit, [*best, *zip(scores[top], (start + branches[top]).tolist())]
        )
        prefix_log_prob = cumulative_log_probs[-1]

    for score, steps in best:
        excluded = (
            (*path_set.barred, path[steps])
            if steps == path_set.steps
            else (path[steps],)
        )
        # Truncate the Gumbel noise so that no subset exceeds the maximum score of its parent set.
        yield _PathSet(np.logaddexp(path_set.cost, -score), path_index, steps, excluded)


def _log_inclusion_probability(log_probability: float, threshold: float) -> float:
    """Return the log probability that the perturbed score exceeds `threshold`."""
    margin = min(log_probability - threshold, 30)
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(margin)))


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, log_weights: np.ndarray, k: int
) -> Iterator[list]:
    """Build one lattice for the whole batch, then search it one slice of texts at a time."""
    text_bytes = [
        b" " + text.encode() if text else b"" for text in batch["text"].to_pylist()
    ]
    sizes = list(map(len, text_bytes))
    units = split_units(text_bytes, vocabulary)
    sampler = _LatticeSampler(Lattice(units.distinct, vocabulary), log_weights)
    for start, end in slice_bounds(batch.columns, _SEARCH_BYTES):
        slice_units = units.of_texts(start, end)
        yield _search_lattice(
            batch[start:end], sizes[start:end], slice_units, sampler, vocabulary, k
        )


def _search_lattice(
    batch: pa.RecordBatch,
    sizes: list[int],
    units: Units,
    sampler: _LatticeSampler,
    vocabulary: Vocabulary,
    k: int,
) -> list:
    rngs = [np.random.default_rng(key % 2**64) for key in batch["key"].to_pylist()]
    walks = []
    for _ in range(k):
        uniforms = [rng.random(size, np.float32) for rng, size in zip(rngs, sizes)]
        sampled_edges = sampler.walk_all(units, np.concatenate(uniforms))
        walks.append(np.split(sampled_edges, np.cumsum(sizes)[:-1]))

    samples = []
    for row, rng in enumerate(rngs):
        paths, threshold = _find_top_paths(sampler, [walk[row] for walk in walks], rng)
        for rank, path in enumerate(paths, 1):
            log_probability = float(sampler.log_chance[path].sum())
            scores = log_probability, _log_inclusion_probability(
                log_probability, threshold
            )
            samples.append((row, rank, sampler.lattice.piece[path], *scores))

    rows, ranks, pieces, log_probabilities, log_inclusions = map(list, zip(*samples))
    ids = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, pieces)]), np.concatenate(pieces)
    )
    texts = batch["text"].to_pylist()
    round_trips = [
        text == texts[row] for row, text in zip(rows, vocabulary.decode(ids))
    ]
    return [
        batch["doc_id"].take(rows),
        ranks,
        ids,
        log_probabilities,
        log_inclusions,
        round_trips,
    ]
