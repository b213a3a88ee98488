"""Feature extraction for the content model: each DOM node's zone and a few binned features."""

import re

import numpy as np

from tallyfit.llm import dom

# Zones: on a page without landmarks, outside the landmark, inside it, and inside boilerplate.
UNMARKED, OUTSIDE, INSIDE, FURNITURE = range(4)
# Categorical node features, each taking one of ``N_VALUES`` values.
BIAS, KIND, LENGTH, LINKS, SHARE, BLOCKS, PLACE, WORDING = range(8)
N_VALUES = 8
# Axes of the weight array: zone, node type (element or text block), feature, value.
SHAPE = (4, 2, 8, N_VALUES)

_LENGTH_BIN_EDGES = (12, 25, 50, 100, 200, 400, 800)
_LINK_DENSITY_BIN_EDGES = (0.05, 0.3, 0.6, 0.9)
_SHARE_BIN_EDGES = (0.02, 0.05, 0.15, 0.4, 0.7, 0.999)
_BLOCK_COUNT_BIN_EDGES = (1, 2, 3, 5, 9)

# Common phrases in boilerplate notices, matched against blocks of up to 200 characters.
_NOTICE = re.compile(
    "©|advertisement|all rights reserved|cookies|privacy policy|sign up|subscribe"
)


def assign_zones(forest: dom.Forest) -> np.ndarray:
    """Assign a zone to each node based on markup cues."""
    chars = forest.subtree_sums(forest.chars)
    link_chars = forest.subtree_sums(forest.link_chars)
    cues = forest.cues
    root = forest.roots[forest.pages]
    has_headline = forest.subtree_sums(forest.kinds == dom.HEADLINE) > 0
    has_landmark = forest.subtree_sums(cues >= dom.NAMED_CONTENT) > 0

    # Page-level wrappers and the article's own header are not boilerplate, despite their cues.
    is_wrapper = forest.subtree_sums(cues == dom.MAIN) > 0
    is_wrapper |= has_headline & has_landmark & (2 * chars > chars[root])
    is_title = (
        (cues == dom.HEADER)
        & has_headline
        & forest.is_within(cues >= dom.NAMED_CONTENT)
    )
    is_boilerplate = (
        np.isin(cues, (dom.FURNITURE, dom.HEADER)) & ~is_wrapper & ~is_title
    )
    is_menu = (
        (link_chars > 0.9 * chars)
        & (forest.subtree_sums(forest.chars > 0) > 2)
        & ~has_headline
    )
    is_menu &= (
        ~forest.is_within(cues == dom.ARTICLE) & ~has_landmark & (chars < chars[root])
    )
    in_boilerplate = forest.is_within(is_boilerplate | is_menu)

    # Use the strongest landmark type that contains the headline or enough of the non-link text.
    prose_chars = (forest.chars - forest.link_chars) * ~in_boilerplate
    zones = np.full(len(cues), UNMARKED)
    for landmark in (dom.NAMED_CONTENT, dom.MAIN, dom.ARTICLE):
        inside = forest.is_within((cues == landmark) & ~in_boilerplate)
        covers_prose = 3 * forest.subtree_sums(
            prose_chars * inside
        ) > forest.subtree_sums(prose_chars)
        covers_headline = (
            forest.subtree_sums(inside & (forest.kinds == dom.HEADLINE)) > 0
        )
        use_landmark = (
            covers_prose | covers_headline & (landmark != dom.NAMED_CONTENT)
        )[root]
        zones[use_landmark] = np.where(inside, INSIDE, OUTSIDE)[use_landmark]
    return np.where(in_boilerplate, FURNITURE, zones)


def extract_node_features(forest: dom.Forest) -> np.ndarray:
    """Return a flat index into an array of shape ``SHAPE`` for each node and feature."""
    is_block = forest.chars > 0
    kinds = forest.kinds
    root = forest.roots[forest.pages]
    chars = forest.subtree_sums(forest.chars)
    link_chars = forest.subtree_sums(forest.link_chars)
    prose_chars = chars - link_chars

    cum_blocks, cum_headlines = (
        np.append(0, np.cumsum(x)) for x in (is_block, kinds == dom.HEADLINE)
    )
    is_last = cum_blocks[forest.ends] == cum_blocks[forest.ends[root]]
    headlines_seen = cum_headlines[forest.ends]
    headlines_total = cum_headlines[forest.ends[root]]
    precedes_headline = (headlines_seen == cum_headlines[root]) & (
        headlines_total > headlines_seen
    )
    is_notice = [
        len(text) <= 200 and bool(_NOTICE.search(text.lower())) for text in forest.texts
    ]

    values = np.zeros((len(kinds), SHAPE[2]), np.intp)
    values[:, KIND] = kinds
    values[:, LENGTH] = np.digitize(prose_chars, _LENGTH_BIN_EDGES)
    values[:, LINKS] = np.digitize(
        link_chars / np.maximum(chars, 1), _LINK_DENSITY_BIN_EDGES
    )
    values[:, SHARE] = np.digitize(
        prose_chars / np.maximum(prose_chars[root], 1), _SHARE_BIN_EDGES
    )
    values[:, BLOCKS] = np.digitize(
        forest.subtree_sums(is_block), _BLOCK_COUNT_BIN_EDGES
    )
    values[:, PLACE] = is_last + 2 * precedes_headline
    values[:, WORDING] = is_notice
    indices = (
        assign_zones(forest)[:, None],
        is_block[:, None],
        np.arange(SHAPE[2]),
        values,
    )
    return np.ravel_multi_index(indices, SHAPE)
