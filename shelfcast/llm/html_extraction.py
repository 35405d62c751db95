"""Main text extraction from web pages using minimum-cut labelling.

A page is split into text blocks. A logistic classifier scores each block's log-odds of being content, which become
its edge capacity from the source or to the sink. Adjacent blocks and DOM siblings are connected by edges whose
weight decreases with tree distance. The minimum cut gives the lowest-cost labelling: a one-word line or a link
between two paragraphs is kept, while a well-formed sentence in a sidebar is dropped.

The classifier is weakly supervised: labels come from what the pages' own markup identifies as article or
boilerplate (`FURNITURE`).
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from shelfcast.llm.arrays import chunk_batches
from shelfcast.llm.min_cut import label_by_min_cut
from shelfcast.llm.page_blocks import (
    AD_LABEL_PATTERN,
    ARTICLE,
    FURNITURE,
    BOILERPLATE_HEADING_PATTERN,
    BOILERPLATE_KEYWORDS,
    HEADING_TAGS,
    PLAIN,
    Block,
    Element,
    Page,
    split_identifier,
    parse_page,
)
from shelfcast.llm.rows import valid_utf8_text

# Block features and their prior weights, used as both the initial values and the regularisation target.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "log_words": 0.6,
    "link_share": -6.0,
    "ends_as_sentence": 0.7,
    "headline": 3.5,
    "in_story": 3.0,
    "notice_wording": -2.5,
}
# Log-odds offset for each markup role. `PLAIN` applies only on pages with article markup.
MARKUP_LOG_ODDS = {PLAIN: -2.0, ARTICLE: 3.5, FURNITURE: -20.0}
NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookie|privacy policy|terms of (use|service)|subscribe|advertis"
)
MAX_NOTICE_CHARS = 200
MIN_PARAGRAPH_CHARS = 80
# Capacities are integers, in hundredths of log-odds.
CAPACITY_SCALE = 100
MAX_TREE_DISTANCE = 8
# Deliberately low estimate, used to decide how many pages to sample for training.
BLOCKS_PER_PAGE = 10


@dataclass(frozen=True)
class BlockClassifier:
    """One weight per feature in `PRIOR_WEIGHTS`, and the log-odds penalty for labelling sibling blocks differently."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    smoothness: float = 1.5


def fit_block_classifier(
    pages: DataFrame, max_blocks: int = 20_000, l2_penalty: float = 0.1
) -> BlockClassifier:
    """Fit the weights on at most `max_blocks` markup-labelled blocks from a hash-based sample of pages.

    The mean log-loss is regularised by `l2_penalty` / 2 times the squared distance from the prior weights, to avoid
    overfitting to a single page template. If there are no labelled blocks, the prior weights are used.
    """
    n_buckets = pages.count() * BLOCKS_PER_PAGE // max_blocks + 1
    hashed_pages = pages.select(
        xxhash64("page_id", "url").alias("draw"), valid_utf8_text("html").alias("html")
    )
    sampled_pages = hashed_pages.filter(pmod("draw", lit(n_buckets)) == 0)
    blocks = sampled_pages.mapInArrow(
        _extract_training_examples, "draw bigint, block bigint, example array<double>"
    )
    sample = (
        blocks.orderBy(xxhash64("draw", "block"), "example")
        .limit(max_blocks)
        .toArrow()["example"]
    )
    classifier = BlockClassifier()
    if not len(sample):
        return classifier
    examples = sample.combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    features = examples[:, :-1]
    labels = examples[:, -1]
    prior = np.array(classifier.weights)
    # This is an upper bound on the Hessian (Böhning, 1992), so every step decreases the loss.
    hessian_bound = features.T @ features / (4 * len(labels)) + l2_penalty * np.eye(
        len(prior)
    )
    weights = prior.copy()
    for _ in range(100):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= np.linalg.solve(
            hessian_bound,
            features.T @ errors / len(labels) + l2_penalty * (weights - prior),
        )
    return replace(classifier, weights=tuple(weights.round(6).tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Return `page_id, url, text` for every input row, regardless of its id or url. Requires no shuffle.

    `text` contains the content blocks in page order, one per line. It is empty if the page is null, empty or has
    no content.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), classifier) for html in htmls], pa.string()
        )

    return pages.select(
        "page_id", "url", extract(valid_utf8_text("html")).alias("text")
    )


def extract_page_text(
    html: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    if not page.blocks:
        return ""
    features, roles = extract_block_features(page)
    has_article_markup = ARTICLE in roles
    markup_bias = [
        MARKUP_LOG_ODDS[role] if has_article_markup or role != PLAIN else 0
        for role in roles
    ]
    scores = (
        np.rint(CAPACITY_SCALE * (np.dot(features, classifier.weights) + markup_bias))
        .astype(int)
        .tolist()
    )
    labels = label_by_min_cut(
        scores, _build_block_edges(page.blocks, CAPACITY_SCALE * classifier.smoothness)
    )
    return "\n".join(
        [block.text for block, is_content in zip(page.blocks, labels) if is_content]
    )


def extract_block_features(page: Page) -> tuple[list[tuple], list[int]]:
    """Return each block's features and markup role (`ARTICLE`, `FURNITURE` or `PLAIN`)."""
    unlinked_chars, n_blocks, with_headline = _compute_subtree_stats(page)
    roles = _propagate_roles(
        page,
        _infer_roles_from_text(page, unlinked_chars, n_blocks, with_headline),
        unlinked_chars,
        with_headline,
    )
    main_content = _find_main_content_elements(page, roles, n_blocks)
    lacks_headline = not any(
        block.element.box.tag == "h1" and block.element in main_content
        for block in page.blocks
    )
    features, block_roles = [], []
    for block in page.blocks:
        text = block.text
        role = roles[block.element]
        in_main = block.element in main_content
        # If the main content is distinct from the whole page, its paragraphs may legitimately mention e.g. cookies.
        is_main_paragraph = (
            in_main
            and block.element.box.tag == "p"
            and page.elements[0] not in main_content
        )
        is_notice = (
            not is_main_paragraph
            and len(text) < MAX_NOTICE_CHARS
            and bool(NOTICE_PATTERN.search(text.lower()))
        )
        is_headline = block.element.box.tag == "h1" and (in_main or lacks_headline)
        log_words = math.log(min(max(text.count(" ") + 1, len(text) / 8), 50))
        features.append(
            (
                1,
                log_words,
                block.link_share,
                text[-1] in ".!?。",
                is_headline,
                in_main,
                is_notice,
            )
        )
        block_roles.append(
            PLAIN if role == ARTICLE and not (in_main or is_headline) else role
        )
    return features, block_roles


def _compute_subtree_stats(
    page: Page,
) -> tuple[dict[Element, float], dict[Element, int], set[Element]]:
    """Return the unlinked character and block counts per subtree, and the elements that contain a headline."""
    unlinked_chars = defaultdict(float)
    n_blocks = defaultdict(int)
    with_headline = {block.element for block in _find_headlines(page)}
    for block in page.blocks:
        unlinked_chars[block.element] += block.unlinked_chars
        n_blocks[block.element] += 1
    for element in page.elements[:0:-1]:
        unlinked_chars[element.parent] += unlinked_chars[element]
        n_blocks[element.parent] += n_blocks[element]
        if element in with_headline:
            with_headline.add(element.parent)
    return unlinked_chars, n_blocks, with_headline


def _find_headlines(page: Page) -> list[Block]:
    """Return the `h1` blocks, falling back to the first non-boilerplate `h2` followed by a paragraph."""
    return [block for block in page.blocks if block.element.box.tag == "h1"] or [
        block
        for block, next_block in pairwise(page.blocks)
        if block.element.box.tag == "h2"
        and next_block.unlinked_chars >= MIN_PARAGRAPH_CHARS
        and not BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
    ][:1]


def _infer_roles_from_text(
    page: Page,
    unlinked_chars: dict[Element, float],
    n_blocks: dict[Element, int],
    with_headline: set[Element],
) -> dict[Element, int]:
    """Infer element roles from their leading text, overriding the roles implied by their names.

    A container starting with "12 comments", or a small one starting with "Advertisement", is boilerplate. A section
    whose name is just a slug of its heading, such as `side-effects`, is not.
    """
    protected = {
        page.elements[0],
        *with_headline,
        *(element for element in page.elements if element.role == ARTICLE),
    }
    roles, first_blocks = {}, {}
    for block in page.blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
        box = block.element.box
        is_heading = box.tag in HEADING_TAGS
        is_ad_label = AD_LABEL_PATTERN.fullmatch(block.text)
        if (
            is_ad_label
            or is_heading
            and BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
        ):
            # An ad label or a comments link can also appear at the top of the article's own container.
            max_chars = (
                MAX_NOTICE_CHARS if is_ad_label or block.link_share else math.inf
            )
            while (
                first_blocks[box] is block
                and box not in protected
                and unlinked_chars[box] <= max_chars
            ):
                roles[box] = FURNITURE
                if n_blocks[box] > 1:
                    break
                box = box.parent
        elif is_heading and not BOILERPLATE_KEYWORDS.issuperset(
            words := split_identifier(block.text)
        ):
            candidates = [box, box.parent] if box.parent.tag == "section" else [box]
            roles |= {
                node: PLAIN
                for node in candidates
                if node.role == FURNITURE and split_identifier(node.names) == words
            }
    return roles


def _propagate_roles(
    page: Page,
    role_overrides: dict[Element, int],
    unlinked_chars: dict[Element, float],
    with_headline: set[Element],
) -> dict[Element, int]:
    """Resolve each element's own or inherited role. Boilerplate takes precedence over article, with two exceptions.

    A form or an element with a layout name may wrap the whole page, and an article's own header contains its headline.
    """
    root = page.elements[0]
    wrappers = set()
    for element in page.elements[:0:-1]:
        wraps_content = element in with_headline and (
            element.tag == "article"
            or unlinked_chars[element] > unlinked_chars[root] / 2
        )
        if wraps_content or element.tag == "main" or element in wrappers:
            wrappers.update((element, element.parent))
    roles, article_headers = {root: PLAIN}, set()
    for element in page.elements[1:]:
        inherited = roles[element.parent]
        role = role_overrides.get(element, element.role)
        if (
            role == FURNITURE
            and element in wrappers
            and element.tag not in ("header", "footer", "nav", "aside")
        ):
            role = ARTICLE if element.tag in ("article", "main") else PLAIN
        is_header = (
            role == FURNITURE
            and inherited == ARTICLE
            and (element.tag == "header" or element in with_headline)
        )
        if is_header or element.parent in article_headers and role != FURNITURE:
            article_headers.add(element)
        roles[element] = (
            ARTICLE
            if element in article_headers and element.tag in HEADING_TAGS
            else max(inherited, role)
        )
    return roles


def _find_main_content_elements(
    page: Page, roles: dict[Element, int], n_blocks: dict[Element, int]
) -> set[Element]:
    """Return the elements in and around the container with the highest concentration of non-boilerplate text."""
    root = page.elements[0]
    containers = {root: root}
    for element in page.elements[1:]:
        is_container = (
            n_blocks[element] > 1 and element.box is element and element.tag != "p"
        )
        containers[element] = (
            element
            if is_container or element.role == ARTICLE
            else containers[element.parent]
        )
    scores, with_h1 = Counter({root: 0.0}), set()
    for block in page.blocks:
        if roles[block.element] != FURNITURE:
            container = containers[block.element]
            length = block.unlinked_chars
            scores[container] += length
            if container.parent:
                scores[containers[container.parent]] += length / 2
            if block.element.box.tag == "h1" and container is not root:
                with_h1.add(container)

    def score_container(element: Element) -> float:
        markup_boost = (
            20 if element.tag == "article" else 4 if roles[element] == ARTICLE else 1
        )
        return scores[element] * markup_boost * (8 if element in with_h1 else 1)

    best = max(scores, key=score_container)
    main_content = {_find_enclosing_article(best, best in with_h1)}
    for element in page.elements:
        # An article may continue in sibling containers with the same tag and names.
        is_continuation = element.parent is best.parent and (
            element.tag,
            element.names,
        ) == (best.tag, best.names)
        if (
            element.parent in main_content
            or is_continuation
            and best.tag != "article"
            and (best.names or best.tag == "section")
        ):
            main_content.add(element)
    return main_content


def _find_enclosing_article(container: Element, has_headline: bool) -> Element:
    """Return the enclosing `article`, else the nearest `ARTICLE` ancestor if the headline is missing, else `container`."""
    candidates, element = [], container
    while element:
        candidates += [element] if element.role == ARTICLE else []
        element = element.parent
    articles = [element for element in candidates if element.tag == "article"]
    if articles:
        return articles[0]
    return candidates[0] if candidates and not has_headline else container


def _build_block_edges(
    blocks: list[Block], base_weight: float
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges from each block to the previous block and, if different, its previous same-tag sibling."""
    last_sibling: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        box = block.element.box
        if index:
            yield index - 1, index, round(
                2
                * base_weight
                / max(_tree_distance(blocks[index - 1].element.box, box), 2)
            )
        sibling = last_sibling.get((box.parent, box.tag), index - 1)
        if sibling != index - 1:
            yield sibling, index, round(base_weight / 2)
        last_sibling[box.parent, box.tag] = index


def _tree_distance(left: Element, right: Element) -> int:
    """Return the path length between two elements, capped at `MAX_TREE_DISTANCE`."""
    distance = 0
    while left is not right and distance < MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _extract_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"draw": pa.int64(), "block": pa.int64(), "example": pa.list_(pa.float64())}
    )
    for chunk in chunk_batches(batches, "html"):
        examples = [
            {
                "draw": page["draw"],
                "block": index,
                "example": [*map(float, features), float(role == ARTICLE)],
            }
            for page in chunk.to_pylist()
            for index, (features, role) in enumerate(
                zip(*extract_block_features(parse_page(page["html"])))
            )
            if role != PLAIN
        ]
        yield pa.RecordBatch.from_pylist(examples, schema)
