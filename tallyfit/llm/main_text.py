"""Extract the main text of web pages with a conditional random field over their DOM trees.

Every element and text block is classified as content or boilerplate. Feature-dependent potentials
link each node to its parent, so a short line among paragraphs tends to be classified as content,
and a long one surrounded by boilerplate does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, octet_length

from tallyfit.llm import dom
from tallyfit.llm import dom_features as features
from tallyfit.llm.rows import bounded_sample
from tallyfit.llm.tree_model import compute_pair_marginals
from tallyfit.llm.words import decode_texts, split_batches
from tallyfit.ml.optimize import minimize
from tallyfit.session import repartition_for_parallelism

_BLOCKS_TYPE = "array<struct<text: string, probability: double>>"


@dataclass(frozen=True)
class ContentModel:
    """Tree CRF with ``weights[feature, parent_state, node_state]``, where state 1 is content."""

    weights: np.ndarray

    def marginals(self, forest: dom.Forest) -> np.ndarray:
        """Return each node's probability of being content."""
        potentials = _compute_potentials(
            self.weights, features.extract_node_features(forest)
        )
        return compute_pair_marginals(forest.parents, forest.levels, potentials)[0][
            :, :, 1
        ].sum(axis=1)

    def blocks(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and all ``blocks`` in page order, with probabilities."""

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "html"):
                forest = dom.Forest(decode_texts(batch["html"]))
                leaves = np.flatnonzero(forest.chars)
                fields = (
                    pa.array(forest.texts).take(leaves),
                    self.marginals(forest)[leaves],
                )
                blocks = pa.StructArray.from_arrays(fields, ["text", "probability"])
                offsets = np.append(np.searchsorted(leaves, forest.roots), len(leaves))
                page_blocks = pa.ListArray.from_arrays(offsets, blocks)
                yield batch.drop_columns("html").append_column("blocks", page_blocks)

        rows = repartition_for_parallelism(
            pages.selectExpr("bigint(page_id)", "string(url)", "string(html)")
        )
        result = rows.drop("html").withColumn("blocks", lit(None).cast(_BLOCKS_TYPE))
        return rows.mapInArrow(score_blocks, result.schema)

    def extract(self, pages: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Return ``page_id``, ``url`` and ``text`` (the content blocks joined by blank lines).

        Character references are decoded, and whitespace within a block, including ``<br>``,
        collapses to one space. Every input row produces an output row, including duplicates and
        rows with a null ID or URL. Null HTML and pages without content yield empty text. Pages are
        parsed in full, however long, deeply nested or malformed.
        """
        content = F.filter(
            "blocks", lambda block: block["probability"] >= min_probability
        )
        text = array_join(content["text"], "\n\n")
        return self.blocks(pages).select("page_id", "url", text.alias("text"))


def fit_content_model(
    pages: DataFrame,
    label: str | None = None,
    max_pages: int = 200,
    max_page_bytes: int = 128 * 2**10,
    prior_strength: float = 3.0,
) -> ContentModel:
    """Fit by maximum likelihood on at most ``max_pages`` pages of up to ``max_page_bytes`` each.

    ``label`` names a column containing each page's main text, with blocks separated by blank lines.
    If omitted, labels are derived from landmarks such as ``<article>``. Pages without labelled
    content are ignored.

    The training data is augmented by progressively masking landmarks, cues, tags and boilerplate,
    so the model generalizes to pages that lack them. Weights are regularized towards a prior that
    relies on cues and favours prose over links. With no training data, the prior is returned.
    """
    label_col = col(label) if label else lit(None)
    rows = pages.select(
        col("html").cast("string"), label_col.cast("string").alias("wanted")
    )
    rows = rows.filter(octet_length("html") <= max_page_bytes)
    if label:
        rows = rows.filter(col("wanted").isNotNull())
    sample = bounded_sample(rows, "html", max_pages).toArrow()
    prior = _build_prior_weights()
    if not len(sample):
        return ContentModel(prior)

    forest = dom.Forest(decode_texts(sample["html"]))
    if label:
        is_content = _match_main_text(forest, decode_texts(sample["wanted"]))
    else:
        is_content = features.assign_zones(forest) == features.INSIDE
    return ContentModel(
        _fit(forest, is_content & (forest.chars > 0), prior, prior_strength)
    )


def _build_prior_weights() -> np.ndarray:
    weights = np.zeros((*features.SHAPE, 2, 2))
    zone_bias = weights[:, :, features.BIAS, 0]
    zone_bias[..., 0, 1], zone_bias[..., 1, 0] = -1, -1
    zone_bias[features.INSIDE, :, :, 1] += 5
    zone_bias[features.OUTSIDE, :, :, 1] -= 3
    zone_bias[features.FURNITURE, :, :, 1] -= 5
    unmarked_block = weights[features.UNMARKED, 1, :, :, :, 1]
    unmarked_block[features.LENGTH] += np.linspace(0, 3, features.N_VALUES)[:, None]
    unmarked_block[features.LINKS, 2:] -= 3
    unmarked_block[features.SHARE, 5:7] += [[2], [7]]
    unmarked_block[features.WORDING, 1] -= 3
    return weights.reshape(-1, 2, 2)


def _build_masked_views(forest: dom.Forest, is_content: np.ndarray) -> list[np.ndarray]:
    """Return node features for the original pages and for progressively masked variants."""
    zeros = np.zeros_like(forest.cues)
    no_landmarks = forest.disguised(
        cues=forest.cues * (forest.cues < dom.NAMED_CONTENT)
    )
    no_cues = forest.disguised(cues=zeros)
    no_tags = no_cues.disguised(kinds=zeros)
    content_lengths = {
        "chars": forest.chars * is_content,
        "link_chars": forest.link_chars * is_content,
    }
    only_content = [view.disguised(**content_lengths) for view in (no_cues, no_tags)]
    views = [forest, no_landmarks, no_cues, no_tags, *only_content]
    return [features.extract_node_features(view) for view in views]


def _compute_potentials(weights: np.ndarray, node_features: np.ndarray) -> np.ndarray:
    return sum(weights.take(feature_ids, axis=0) for feature_ids in node_features.T)


def _match_main_text(forest: dom.Forest, main_texts: list[str]) -> np.ndarray:
    content_blocks = [
        {" ".join(block.split()) for block in text.split("\n\n")} for text in main_texts
    ]
    return np.array(
        [text in content_blocks[page] for text, page in zip(forest.texts, forest.pages)]
    )


def _fit(
    forest: dom.Forest, is_content: np.ndarray, prior: np.ndarray, prior_strength: float
) -> np.ndarray:
    # An element is content if its subtree has any, unless one child element has all of the page's.
    subtree_counts = forest.subtree_sums(is_content)
    page_totals = subtree_counts[forest.roots[forest.pages]]
    states = np.append(subtree_counts > 0, False).astype(np.intp)
    states[forest.parents[(subtree_counts == page_totals) & (forest.chars == 0)]] = 0
    is_labelled = (page_totals > 0)[:, None, None]
    observed = np.zeros((len(subtree_counts), 2, 2))
    observed[np.arange(len(subtree_counts)), states[forest.parents], states[:-1]] = 1
    views = _build_masked_views(forest, is_content)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        offsets = params.reshape(prior.shape)
        loss = prior_strength * (offsets**2).sum() / 2
        gradient = prior_strength * offsets.reshape(-1, 4)
        for view in views:
            potentials = _compute_potentials(prior + offsets, view) * is_labelled
            expected, log_partition = compute_pair_marginals(
                forest.parents, forest.levels, potentials
            )
            loss += log_partition - (observed * potentials).sum()
            residuals = ((expected - observed) * is_labelled).reshape(-1, 4)
            for state_pair in range(4):
                feature_residuals = np.repeat(residuals[:, state_pair], view.shape[1])
                gradient[:, state_pair] += np.bincount(
                    view.ravel(), feature_residuals, len(prior)
                )
        return loss, gradient.ravel()

    feature_counts = sum(
        np.bincount(view.ravel(), minlength=len(prior)) for view in views
    )
    curvature = np.repeat(feature_counts / 100 + prior_strength, 4)
    solution = minimize(
        objective, np.zeros(prior.size), curvature, max_iter=40, tolerance=0.1
    )
    return prior + solution.reshape(prior.shape)
