"""Extract the main text of web pages using a conditional random field (CRF) over each page's DOM tree.

Each node is labelled as boilerplate, content, or a wrapper around the article. Node potentials come from the node's
features, and parent-child edge potentials add context: a one-word paragraph inside an article is kept, while a long
comment inside a comment thread is dropped. Sum-product inference gives each block's content probability. Training
uses a bounded sample; extraction is a single pass with no shuffle.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.llm.arrays import sizes_to_offsets
from tendermill.llm.columns import map_texts, named, sanitize_text
from tendermill.llm.page_trees import (
    Node,
    Observation,
    lowest_common_ancestor,
    build_observations,
    page_tree,
)
from tendermill.llm.samples import sample_distinct
from tendermill.llm.tree_inference import Forest

BOILERPLATE, WRAPPER, CONTENT = range(3)
_NUM_STATES = 3
# The edge type depends on the child: an element, one of several text blocks, or the parent's only text block.
_NUM_EDGE_TYPES = 3
_DROPOUT = 0.3


class _Page(NamedTuple):
    """Model input for a single page, with one entry per node in each field."""

    parents: list[int]
    depths: list[int]
    edge_kinds: list[int]
    observed: list[Observation]

    @classmethod
    def of(cls, nodes: list[Node]) -> Self:
        edge_kinds = [
            bool(node.text) * (1 + (nodes[node.parent].blocks == 1)) for node in nodes
        ]
        return cls(
            [node.parent for node in nodes],
            [node.depth for node in nodes],
            edge_kinds,
            build_observations(nodes),
        )


def _extract_features(observation: Observation) -> Iterator[tuple]:
    """Yield each field alone and crossed with node position, since signals are stronger outside the article body."""
    for name, value in zip(Observation._fields, observation):
        yield name, value
        yield name, value, observation.place_to_body, observation.place_to_frame, bool(
            observation.wording
        )


class _Batch:
    """A batch of pages combined into one forest. Features are computed once per distinct observation."""

    def __init__(self, pages: Sequence[_Page]):
        self.bounds = sizes_to_offsets([len(page.parents) for page in pages])
        parents = np.concatenate(
            [np.add(page.parents, start) for page, start in zip(pages, self.bounds)]
        )
        self.depths = np.concatenate([page.depths for page in pages])
        self.forest = Forest(parents, self.depths)
        self.edge_kinds = np.concatenate([page.edge_kinds for page in pages])
        obs_codes: dict[Observation, int] = {}
        self.codes = np.array(
            [
                obs_codes.setdefault(obs, len(obs_codes))
                for page in pages
                for obs in page.observed
            ]
        )
        self.features = [list(_extract_features(obs)) for obs in obs_codes]

    def feature_rows(self, feature_index: Mapping[tuple, int]) -> np.ndarray:
        """Return weight row indices for each distinct observation's features. Unknown features map to the last row."""
        return np.array(
            [
                [feature_index.get(feature, -1) for feature in features]
                for features in self.features
            ]
        )


@dataclass(frozen=True)
class ContentModel:
    """CRF log potentials: one weight row per feature, a final zero row, and one transition matrix per edge type."""

    feature_rows: Mapping[tuple, int]
    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(
        self, batch: _Batch, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the marginal probabilities of each node's states and each edge's state pairs."""
        node_scores = np.stack(
            [weights[rows].sum(axis=1) for weights in self.node_weights.T], axis=1
        )[batch.codes]
        return batch.forest.marginals(node_scores, self.edge_weights[batch.edge_kinds])

    def blocks(self, pages: pa.Array) -> pa.Array:
        """Return each page's text blocks with their content probabilities."""
        trees = [page_tree(html) for html in pages.to_pylist()]
        batch = _Batch([_Page.of(nodes) for nodes in trees])
        content_probs = iter(
            self.marginals(batch, batch.feature_rows(self.feature_rows))[0][
                :, CONTENT
            ].tolist()
        )
        blocks = [
            [(node.text, prob) for node, prob in zip(nodes, content_probs) if node.text]
            for nodes in trees
        ]
        return pa.array(
            blocks, pa.list_(pa.struct({"text": pa.string(), "content": pa.float64()}))
        )


def _states(nodes: list[Node], main_text: str) -> list[int]:
    """Label each node with its state, treating blocks that align with lines of ``main_text`` as content."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    block_ids = [node_id for node_id, node in enumerate(nodes) if node.text]
    matches = SequenceMatcher(
        None, [nodes[node_id].text for node_id in block_ids], lines, False
    ).get_matching_blocks()
    content_ids = [
        node_id
        for start, _, size in matches
        for node_id in block_ids[start : start + size]
    ]
    content_root = (
        lowest_common_ancestor(nodes, nodes[content_ids[0]].parent, content_ids[-1])
        if content_ids
        else 0
    )
    states = [BOILERPLATE] * len(nodes)
    for node_id in content_ids:
        while node_id >= 0 and states[node_id] == BOILERPLATE:
            states[node_id], node_id = (
                CONTENT if node_id >= content_root else WRAPPER
            ), nodes[node_id].parent
    return states


def _build_training_examples(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
    trees = zip(map(page_tree, pages.to_pylist()), main_texts.to_pylist())
    return pa.array(
        [json.dumps([_states(nodes, text), *_Page.of(nodes)]) for nodes, text in trees],
        pa.string(),
    )


def _fit(batch: _Batch, states: np.ndarray, penalty: float, steps: int) -> ContentModel:
    """Maximise the L2-regularised conditional likelihood with Adam. The gradient is observed minus expected counts.

    Feature dropout is applied at each step so the model doesn't rely on a feature that an unseen site may lack.
    """
    features = sorted(
        {feature for features in batch.features for feature in features}, key=repr
    )
    model = ContentModel(
        {feature: row for row, feature in enumerate(features)},
        np.zeros((len(features) + 1, _NUM_STATES)),
        np.zeros((_NUM_EDGE_TYPES, _NUM_STATES, _NUM_STATES)),
    )
    all_rows = batch.feature_rows(model.feature_rows)
    observed = np.eye(_NUM_STATES)[states]
    observed_pairs = (
        observed[batch.forest.parents][:, :, None]
        * (observed * (batch.depths > 0)[:, None])[:, None, :]
    )
    edge_type_masks = np.eye(_NUM_EDGE_TYPES)[batch.edge_kinds].T

    parameters = (model.node_weights, model.edge_weights)
    moments = [np.zeros((2, *weights.shape)) for weights in parameters]
    rng = np.random.default_rng(0)
    for step in range(1, steps + 1):
        rows = np.where(rng.random(all_rows.shape) < _DROPOUT, len(features), all_rows)
        node_probs, edge_probs = model.marginals(batch, rows)
        errors = (
            np.bincount(batch.codes, error).repeat(rows.shape[1])
            for error in (observed - node_probs).T
        )
        node_gradient = np.stack(
            [np.bincount(rows.ravel(), error, len(features) + 1) for error in errors],
            axis=1,
        )
        node_gradient[-1] = 0
        edge_gradient = np.tensordot(
            edge_type_masks, observed_pairs - edge_probs, axes=1
        )
        for weights, gradient, (mean, mean_square) in zip(
            parameters, (node_gradient, edge_gradient), moments
        ):
            gradient -= penalty * weights
            mean += 0.2 * (gradient - mean)
            mean_square += 0.1 * (gradient**2 - mean_square)
            weights += 0.2 * (1 - step / steps) * mean / (np.sqrt(mean_square) + 1e-9)
    return replace(model, node_weights=model.node_weights * (1 - _DROPOUT))


def train_content_model(
    labelled_pages: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    max_pages: int = 800,
    max_page_chars: int = 200_000,
    penalty: float = 2.0,
    steps: int = 100,
) -> ContentModel:
    """Train a content model on pages labelled with their main text, one block per line.

    Samples up to ``max_pages`` distinct pages of at most ``max_page_chars`` by hash and collects their trees to the
    driver. Rows with a null main text are ignored. With no training pages, the model predicts no content.
    """
    pages = labelled_pages.filter(
        named(main_text).isNotNull() & (F.length(named(html)) <= max_page_chars)
    )
    pages = pages.select(
        sanitize_text(html).alias("html"), sanitize_text(main_text).alias("main_text")
    )
    sample = sample_distinct(pages, max_pages)
    encoded = sample.select(
        map_texts(
            lambda: _build_training_examples,
            "string",
            F.col("html"),
            F.col("main_text"),
        )
    )
    examples = [json.loads(example) for (example,) in sorted(encoded.collect())]
    if not examples:
        return ContentModel(
            {},
            np.zeros((1, _NUM_STATES)),
            np.zeros((_NUM_EDGE_TYPES, _NUM_STATES, _NUM_STATES)),
        )
    trees = [
        _Page(*structure, [Observation(*obs) for obs in observations])
        for _, *structure, observations in examples
    ]
    return _fit(
        _Batch(trees),
        np.concatenate([example[0] for example in examples]),
        penalty,
        steps,
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, html: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add each page's ``blocks`` (structs of ``text`` and ``content`` probability) and its extracted main ``text``.

    The main text consists of the blocks scoring above ``threshold``, joined by newlines in document order. Character
    references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block. Pages are parsed in full
    regardless of size, depth or malformed markup. A null or empty page yields no blocks and an empty string. Rows,
    including duplicates, are processed independently. Existing columns with these names are overwritten.
    """
    blocks = map_texts(
        lambda: model.blocks,
        "array<struct<text: string, content: double>>",
        sanitize_text(html),
    )
    content_blocks = F.filter("blocks", lambda block: block["content"] > threshold)
    return pages.withColumn("blocks", blocks).withColumn(
        "text", F.array_join(content_blocks["text"], "\n")
    )
