"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node is labelled as content or boilerplate. An element is content if any descendant text is.
Each node has a potential over its own label and its parent's, which is log-linear in the node's
features. One upward and one downward pass of sum-product belief propagation give exact marginals,
so each text block is classified in context: a well-written paragraph in a comment thread is
dropped, while a two-word paragraph in the article is kept.

When an element has many children, each child's influence on its label is down-weighted. Otherwise
a small bias in each of a thousand paragraphs would determine the label of a long article.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import slice_by_text_bytes
from dockpulse.llm.corpus import null_to_empty
from dockpulse.llm.html_tree import PAGE_TAGS, Node, node_features, parse_page
from dockpulse.llm.optimize import minimize
from dockpulse.storage.workspace import materialized

MAX_TRAINING_PAGES = 1500
MAX_FEATURES = 5000
_L2_PENALTY = 0.1
_MAX_FULL_WEIGHT_CHILDREN = 2
_LABELLED_TREE_SCHEMA = pa.schema(
    {
        "seed": pa.int64(),
        "parents": pa.list_(pa.int32()),
        "features": pa.list_(pa.list_(pa.string())),
        "is_content": pa.list_(pa.bool_()),
    }
)


class ContentModel(NamedTuple):
    """CRF weights indexed by feature, parent label and node label, where label 1 is content."""

    features: list[str]
    weights: np.ndarray


class TreeBatch:
    """Nodes from several pages, grouped by depth to vectorize message passing over each level."""

    def __init__(self, parents_by_page: Sequence[Sequence[int]]):
        parents, depths = [], []
        for page_parents in parents_by_page:
            offset = len(parents)
            for parent in page_parents:
                parents.append(offset + parent if parent >= 0 else -1)
                depths.append(depths[offset + parent] + 1 if parent >= 0 else 0)
        self.parents = np.array(parents, np.int64)
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, np.cumsum(np.bincount(depths))[:-1]
        )

        sibling_counts = np.bincount(self.parents + 1)[self.parents + 1]
        self.say = np.ones((len(parents), 1, 1))
        for level in self.levels:
            child_weights = np.minimum(
                _MAX_FULL_WEIGHT_CHILDREN / sibling_counts[level], 1
            )
            self.say[level] = (
                self.say[self.parents[level]] * child_weights[:, None, None]
            )

    def potentials(self, scores: np.ndarray) -> np.ndarray:
        """Convert ``scores`` to log potentials, down-weighting only the effect on the parent."""
        return scores - (1 - self.say) * np.logaddexp(scores[..., :1], scores[..., 1:])

    def score_slopes(self, scores: np.ndarray, grad: np.ndarray) -> np.ndarray:
        """Backpropagate ``grad`` through ``potentials`` to get the gradient for ``scores``."""
        probs = np.exp(scores - np.logaddexp(scores[..., :1], scores[..., 1:]))
        return grad - (1 - self.say) * probs * (grad[..., :1] + grad[..., 1:])

    def infer(self, potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the joint marginal of each (parent, node) pair and the log partition function.

        ``potentials`` holds log potentials indexed by node, parent label and node label. Each root
        has a virtual parent labelled as content.
        """
        child_messages = np.zeros((len(self.parents), 2))
        conditionals = np.empty_like(potentials)
        for level in [*reversed(self.levels), self.roots]:
            scores = potentials[level] + child_messages[level, None, :]
            messages = np.logaddexp(scores[..., 0], scores[..., 1])
            conditionals[level] = np.exp(scores - messages[..., None])
            if level is not self.roots:
                for label in (0, 1):
                    np.add.at(
                        child_messages[:, label],
                        self.parents[level],
                        messages[:, label],
                    )

        joint = conditionals
        joint[self.roots, 0] = 0
        for level in self.levels:
            parent_joint = joint[self.parents[level]]
            parent_marginals = parent_joint[:, 0] + parent_joint[:, 1]
            joint[level] *= parent_marginals[..., None]
        return joint, float(messages[:, 1].sum())


class _Design(NamedTuple):
    """A sparse design matrix of ``count`` rows, stored as (``nodes``, ``features``) index pairs."""

    nodes: np.ndarray
    features: np.ndarray
    count: int

    @staticmethod
    def of(features_by_node: pa.ListArray, known: pa.Array) -> "_Design":
        feature_indices = pc.index_in(features_by_node.flatten(), known)
        nodes = features_by_node.value_parent_indices().filter(
            feature_indices.is_valid()
        )
        features = feature_indices.drop_null().to_numpy().astype(np.int64)
        return _Design(nodes.to_numpy(), features, len(features_by_node))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        columns = weights.reshape(-1, 4).T
        sums = [
            np.bincount(self.nodes, column[self.features], self.count)
            for column in columns
        ]
        return np.stack(sums, axis=1).reshape(-1, 2, 2).astype(float)

    def totals(self, node_values: np.ndarray, size: int) -> np.ndarray:
        columns = node_values.reshape(-1, 4).T
        sums = [
            np.bincount(self.features, column[self.nodes], size) for column in columns
        ]
        return np.stack(sums, axis=1).ravel()


def _content_labels(page: list[Node], blocks: Iterable[str | None]) -> list[bool]:
    """Label nodes matching ``blocks``, their ancestors and all page-level nodes as content."""
    unmatched_blocks = Counter(" ".join((block or "").split()) for block in blocks)
    labels = [node.tag in PAGE_TAGS for node in page]
    for index in reversed(range(len(page))):
        node = page[index]
        if node.text and unmatched_blocks[node.text] > 0:
            unmatched_blocks[node.text] -= 1
            labels[index] = True
        if labels[index] and index:
            labels[node.parent] = True
    return labels


def _build_labelled_trees(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, "html"):
        trees = []
        for row in batch.to_pylist():
            page = parse_page(row["html"])
            trees.append(
                {
                    "seed": row["seed"],
                    "parents": [node.parent for node in page],
                    "features": [node_features(node, page) for node in page],
                    "is_content": _content_labels(page, row["blocks"]),
                }
            )
        yield pa.RecordBatch.from_pylist(trees, _LABELLED_TREE_SCHEMA)


def _fit_weights(sample: pa.Table, known: pa.Array) -> np.ndarray:
    """Fit weights to the sampled trees by L2-regularized maximum likelihood."""
    trees = TreeBatch(sample["parents"].to_pylist())
    design = _Design.of(pc.list_flatten(sample["features"]).combine_chunks(), known)
    labels = pc.list_flatten(sample["is_content"]).to_numpy().astype(int)
    observed = np.zeros((design.count, 2, 2))
    parent_labels = np.where(trees.parents < 0, 1, labels[trees.parents])
    observed[np.arange(design.count), parent_labels, labels] = 1

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = design.scores(weights)
        potentials = trees.potentials(scores)
        expected, log_partition = trees.infer(potentials)
        loss = (
            log_partition
            - (potentials * observed).sum()
            + _L2_PENALTY * weights @ weights / 2
        )
        score_grad = trees.score_slopes(scores, expected - observed)
        return loss, design.totals(score_grad, len(known)) + _L2_PENALTY * weights

    # Precondition by feature frequency, since rare features need larger steps than frequent ones.
    scale = np.repeat(
        (1 + np.bincount(design.features, minlength=len(known))) ** -0.25, 4
    )

    def scaled_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = objective(params * scale)
        return loss, grad * scale

    return (
        minimize(scaled_objective, np.zeros(len(scale)), steps=120) * scale
    ).reshape(-1, 2, 2)


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Train the model on pages with ``html`` and ``blocks``, an array of main text strings.

    Up to ``max_pages`` are sampled by HTML hash. Rows with null ``blocks`` are skipped as
    unlabelled. If there are no labelled pages, the model is empty and keeps all text.
    """
    pages = labelled_pages.filter("blocks IS NOT NULL").select(
        null_to_empty("html"), "blocks"
    )
    pages = (
        pages.withColumn("seed", F.xxhash64("html")).orderBy("seed").limit(max_pages)
    )
    parsed_pages = pages.repartition("seed").mapInArrow(
        _build_labelled_trees,
        "seed long, parents array<int>, features array<array<string>>, is_content array<boolean>",
    )
    with materialized(parsed_pages) as trees:
        features = trees.select(
            F.explode(F.array_distinct(F.flatten("features"))).alias("feature")
        )
        feature_counts = (
            features.groupBy("feature").count().orderBy(F.desc("count"), "feature")
        )
        top_features = (
            feature_counts.limit(MAX_FEATURES).toArrow()["feature"].combine_chunks()
        )
        sample = trees.toArrow().sort_by("seed")
    weights = _fit_weights(sample, top_features) if len(sample) else np.zeros((0, 2, 2))
    return ContentModel(top_features.to_pylist(), weights)


def content_marginals(pages: list[list[Node]], model: ContentModel) -> list[np.ndarray]:
    """Return each node's marginal probability of being content, as one array per parsed page."""
    features = [node_features(node, page) for page in pages for node in page]
    design = _Design.of(pa.array(features), pa.array(model.features, pa.string()))
    trees = TreeBatch([[node.parent for node in page] for page in pages])
    joint, _ = trees.infer(trees.potentials(design.scores(model.weights)))
    return np.split(joint[:, :, 1].sum(axis=1), trees.roots[1:])


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each row's full-page ``html``.

    Text blocks with a marginal of at least ``threshold`` are joined by spaces in document order,
    with character references decoded and whitespace collapsed. The result is empty if the HTML is
    null or no block qualifies. Malformed, truncated and deeply nested HTML is parsed on a
    best-effort basis. Rows are processed independently.
    """

    def extract(html_array: pa.Array) -> pa.Array:
        texts = []
        for batch in slice_by_text_bytes(
            [pa.record_batch({"html": html_array})], "html"
        ):
            parsed_pages = [parse_page(html) for html in batch["html"].to_pylist()]
            for page, marginals in zip(
                parsed_pages, content_marginals(parsed_pages, model)
            ):
                content_indices = np.flatnonzero(marginals.round(9) >= threshold)
                texts.append(
                    " ".join(page[i].text for i in content_indices if page[i].text)
                )
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", F.arrow_udf(extract, "string")(null_to_empty("html"))
    )
