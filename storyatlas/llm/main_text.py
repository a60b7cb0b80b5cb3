"""Extract the main text of web pages using each line's text-to-tag ratio.

The method follows Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010). Pages are
often minified, so lines are split as a browser would render them. Link text and boilerplate count as
markup. The ratios are smoothed and clustered into dense and sparse lines. The dense lines determine which
region of the page is the article, and which containers inside it are content. The markup is only used to
find the boundaries of that region, so that its short lines and links are preserved.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import apply_in_batches, sanitize_utf8
from storyatlas.llm.page_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    PROSE_GROUP_TAGS,
    Element,
    Line,
    parse_lines,
)

register_pickle_by_value(__name__)

_BATCH_BYTES = 4 * 1024 * 1024
# Score multiplier for each markup signal that text belongs to an article, such as following a headline.
_LANDMARK_WEIGHT = 4
_PROSE_OR_GROUP_TAGS = PROSE_TAGS | PROSE_GROUP_TAGS
_SECTION_TAGS = _PROSE_OR_GROUP_TAGS | {"section", "article"}
_ROOT_TAGS = ("", "html", "body")
# A link-only list with at least this many entries is a menu, unless it is in the middle of an article element.
_MIN_MENU_ENTRIES = 3


def extract_main_text(
    pages: DataFrame, html: Column | str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add a ``text`` column with each page's article text, without a shuffle. ``sigma`` is the smoothing width in lines.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a best-effort
    basis. Ties between regions go to the first. Rows are processed independently, so duplicates are
    preserved and empty input yields empty output. There is no page length limit. Other columns are
    preserved; an existing ``text`` column is replaced.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, sigma) for page in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text",
        apply_in_batches(
            sanitize_utf8(html), lambda: extract_batch, "string", _BATCH_BYTES
        ),
    )


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page."""
    lines = parse_lines(html)
    if not any(line.content for line in lines):
        return ""
    return " ".join(
        lines[i].text
        for i in _Page(lines, *find_dense_lines(lines, sigma)).article_lines()
    )


def find_dense_lines(
    lines: list[Line], sigma: float = 1.0
) -> tuple[set[int], set[int]]:
    """Return the indices of lines whose smoothed ratio is in the upper cluster, and the subset whose raw ratio is too."""
    # Use a log scale so that one huge paragraph does not make all the others look sparse.
    ratios = np.log1p([line.ratio for line in lines])
    smoothed = smooth(ratios, sigma) * (ratios > 0)
    threshold = cluster_threshold(smoothed)
    dense_indices = np.flatnonzero(smoothed >= threshold)
    return set(dense_indices.tolist()), set(
        dense_indices[ratios[dense_indices] >= threshold].tolist()
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, zero-padding both ends."""
    radius = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at 0."""
    threshold = values.max() / 2
    while (new_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = new_threshold
    return threshold


def _locate_block(
    block: Element, cache: dict[Element, tuple[Element, Element]]
) -> tuple[Element, Element]:
    """Return a block's region and the outermost element within it that contains only that block's prose.

    The region is the enclosing article, or else the nearest ancestor that contains more than that prose.
    Results are memoized in ``cache``, so no element of a deeply nested page is traversed twice.
    """
    visited, element = [], block
    while element.parent and element is not block.article and element not in cache:
        if element.lines > 1 and (
            element.tag == "td" or element.tag not in _PROSE_OR_GROUP_TAGS
        ):
            break
        visited.append(element)
        element = element.parent
    location = cache.get(element) or (
        block.article or element,
        visited[-1] if visited else block,
    )
    cache.update(dict.fromkeys(visited, location))
    return location


class _Page:
    """A page's lines, the indices of the dense ones, and each line's location in the DOM.

    A container whose name suggests boilerplate still counts as text if one of its lines is dense before smoothing,
    or if it is marked up as prose and is not mostly links.
    """

    def __init__(
        self, lines: list[Line], dense_indices: set[int], raw_dense_indices: set[int]
    ) -> None:
        allowed_containers = {
            None,
            *(lines[i].block.suspect for i in raw_dense_indices or dense_indices),
        }

        def is_text(line: Line) -> bool:
            container = line.block.suspect
            is_allowed = container in allowed_containers or (
                container.tag in _SECTION_TAGS
                and container.characters > container.link_characters
            )
            return is_allowed and not line.is_furniture

        self._lines = lines
        self._text = [i for i, line in enumerate(lines) if is_text(line)]
        self._dense = dense_indices.intersection(self._text)
        cache = {}
        self._regions, self._parts = zip(
            *(_locate_block(line.block, cache) for line in lines)
        )
        self._headlines = [i for i in self._text if lines[i].block.tag == "h1"]

    def article_lines(self) -> list[int]:
        """Return the line indices of the headline, all prose in the article's regions, and embedded dense containers."""
        regions = self._article_regions()
        candidates = [i for i in self._text if self._regions[i] in regions]
        style_weights: Counter[tuple[str, str]] = Counter()
        for i in self._dense.intersection(candidates):
            style_weights[self._look(i)] += self._lines[i].content * (
                _LANDMARK_WEIGHT if self._parts[i].tag == "p" else 1
            )
        dominant_style = max(sorted(style_weights), key=style_weights.get)

        def is_prose(i: int) -> bool:
            """Check whether a line is prose. Ads and notices have their own containers, styled unlike the article."""
            container = self._parts[i]
            block = self._lines[i].block
            has_prose_markup = container.tag in _SECTION_TAGS or block.tag in (
                PROSE_TAGS if block.article else HEADING_TAGS
            )
            return (
                has_prose_markup
                or container in regions
                or self._look(i) == dominant_style
            )

        dense_prose = [i for i in candidates if i in self._dense and is_prose(i)]
        start = min(
            i
            for i in candidates
            if i == dense_prose[0] or self._lines[i].block.tag in HEADING_TAGS
        )

        def is_article_line(i: int) -> bool:
            line = self._lines[i]
            container = self._parts[i]
            within_span = start <= i < dense_prose[-1]
            is_enclosed = bool(line.block.article) or (
                i > start and self._regions[i].tag not in _ROOT_TAGS
            )
            if not is_prose(i):
                may_be_text = (
                    within_span
                    or bool(line.block.article)
                    or (is_enclosed and line.block.tag in PROSE_TAGS)
                )
                return may_be_text and i in self._dense and not line.link_characters
            if not line.is_link or line.block.tag == "h1":
                return True
            if (
                container.lines >= _MIN_MENU_ENTRIES
                and container.characters <= container.lines
            ):
                return (
                    dense_prose[0] < i < dense_prose[-1]
                    and container.tag in _PROSE_OR_GROUP_TAGS
                    and bool(line.block.article)
                )
            return line.block.tag in PROSE_TAGS and (
                within_span or (container.tag in _SECTION_TAGS and is_enclosed)
            )

        selected = sorted(
            [
                *filter(is_article_line, candidates),
                *self._insets(range(dense_prose[0], dense_prose[-1]), regions),
            ]
        )
        headline = max(
            (i for i in self._headlines if i <= selected[-1]), default=selected[0]
        )
        return [headline, *selected] if headline < selected[0] else selected

    def _insets(self, span: range, regions: set[Element]) -> list[int]:
        """Return the lines in ``span`` from other regions that are fully dense there, so do not interrupt the article."""
        excluded_regions = regions | {
            self._regions[i] for i in span if i not in self._dense
        }
        return [i for i in span if self._regions[i] not in excluded_regions]

    def _look(self, i: int) -> tuple[str, str]:
        return self._parts[i].tag, self._parts[i].style_class

    def _article_regions(self) -> set[Element]:
        """Return the region with the highest dense-text score, plus any regions that continue the same article."""
        weights: Counter[Element] = Counter()
        headlines = set(self._headlines)
        lead_regions = set()
        after_headline = False
        for i in sorted(self._dense | headlines):
            if i in self._dense:
                weights[self._regions[i]] += self._lines[i].content
                if after_headline:
                    lead_regions.add(self._regions[i])
            after_headline = i in headlines
        headline_regions = {self._regions[i] for i in headlines}

        def score_region(region: Element) -> int:
            num_signals = (
                bool(region.article)
                + (region in lead_regions)
                + (region in lead_regions and region in headline_regions)
            )
            return weights[region] * _LANDMARK_WEIGHT**num_signals

        best = max(weights, key=score_region)
        if best.article:
            return {best}
        article_root = (
            best.parent
            if best not in headline_regions and best.parent in headline_regions
            else best
        )

        def is_continuation(region: Element) -> bool:
            is_matching_sibling = (region.parent, region.tag, region.style_class) == (
                best.parent,
                best.tag,
                best.style_class,
            )
            is_section = region.tag == "section" and (
                is_matching_sibling or region.parent is article_root
            )
            return is_section or (
                is_matching_sibling
                and (
                    article_root is not best
                    or (bool(best.style_class) and best not in headline_regions)
                )
            )

        sections_with_text = {
            self._regions[i] for i in self._text if self._regions[i].tag == "section"
        }
        sections = (
            section
            for section in sections_with_text
            if section.characters > section.link_characters
        )
        return {best, article_root, *filter(is_continuation, [*weights, *sections])}
