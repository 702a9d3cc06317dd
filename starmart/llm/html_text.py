"""Extract the main content of a web page using text-to-tag ratios.

See Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each line's ratio is
its non-link characters per tag; text marked up as boilerplate or comments counts as zero. The
ratios are Gaussian-smoothed and split into two clusters. The dense cluster always determines the
content: the container with the most dense text, plus its dense siblings. Article and headline
markup only add weight. Headings and short paragraphs in these containers are kept, and surrounding
sparse blocks are dropped. Pages are processed independently, so no shuffle is needed.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starmart.llm.html_lines import Element, Line, read_lines
from starmart.llm.tasks import Columns, chunked_udf, text_bytes

# Sparse lines only break ties. Text is weighted higher when it is marked up as main content or
# shares a container with the headline.
_SPARSE_WEIGHT = 0.05
_MAIN_WEIGHT = 3
_HEADLINE_WEIGHT = 3
# Smoothing can push an unrelated line next to the content just into the dense cluster, so a
# container counts as dense only if its mean ratio reaches this fraction of the cluster mean.
_DENSITY_THRESHOLD = 0.75
# Minimum relative text size and density for including siblings that are not dense overall.
_SIBLING_SHARE, _SIBLING_DENSITY = 0.25, 0.15
_TABLE_TAGS = frozenset("table tbody td th thead tr".split())


def extract_main_text(html_column: str = "html", sigma: float = 1.0) -> Column:
    """Extract each page's article text in order, with whitespace collapsed and entities decoded.

    ``sigma`` is the smoothing width, in lines. Null, empty and boilerplate-only pages return an
    empty string. Malformed HTML is parsed on a best-effort basis, and pages are never truncated.
    No other column is read, so identical pages produce identical text.
    """

    def extract_batch(batch: pa.Table) -> Columns:
        pages = (html.decode(errors="replace") for html in batch["text"].to_pylist())
        return {"text": [extract_article(html, sigma) for html in pages]}

    return chunked_udf(extract_batch, "text string", text=text_bytes(html_column))[
        "text"
    ]


def extract_article(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single page. See `extract_main_text`."""
    lines = read_lines(html)
    char_counts = np.array([_count_prose_chars(line) for line in lines])
    if not char_counts.any():
        return ""
    tag_counts = np.array([max(line.tags, 1) for line in lines])
    ratios = gaussian_smooth(np.log1p(char_counts / tag_counts), sigma)
    return " ".join(
        line.text
        for line in _select_content_lines(lines, char_counts, tag_counts, ratios)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian moving average, padding both ends with the edge values."""
    radius = max(1, round(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def find_dense_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values above the Otsu threshold, or all True if the values are equal."""
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(values))
    if sorted_values[-1] - sorted_values[0] < 1e-9:
        return np.ones(len(values), bool)
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return values > sorted_values[separation.argmax()]


def _is_content_candidate(line: Line) -> bool:
    return not (line.element.is_furniture or line.element.is_foreign)


def _count_prose_chars(line: Line) -> int:
    return (
        max(len(line.text) - line.link_chars, 0) if _is_content_candidate(line) else 0
    )


def _select_content_lines(
    lines: list[Line],
    char_counts: np.ndarray,
    tag_counts: np.ndarray,
    ratios: np.ndarray,
) -> Iterator[Line]:
    """Select the content lines using the dense cluster of the smoothed ``ratios``."""
    in_cluster = find_dense_cluster(ratios)
    is_dense = in_cluster & (char_counts > 0)
    containers = [line.element.article or line.element.container for line in lines]
    markup_weights = np.array(
        [_MAIN_WEIGHT**container.is_main for container in containers]
    )
    weighted = np.stack([char_counts * markup_weights, tag_counts]) * np.where(
        is_dense, 1, _SPARSE_WEIGHT
    )
    line_margins = ratios - _DENSITY_THRESHOLD * ratios[in_cluster].mean()
    with_headline = {
        container
        for container, line in zip(containers, lines, strict=True)
        if _is_headline(line)
    }
    scores, margins = Counter(), Counter()
    for container, score, margin in zip(
        containers, weighted[0].tolist(), line_margins.tolist(), strict=True
    ):
        scores[container] += score * _HEADLINE_WEIGHT ** (container in with_headline)
        margins[container] += margin
    best_container = max(scores, key=scores.get)
    in_dense_container = (char_counts > 0) & [
        margins[container] >= 0 for container in containers
    ]
    dense_neighbours = {
        container
        for container in compress(containers, in_dense_container)
        if container.parent is best_container.parent
        or container is best_container.parent
    }
    is_sibling = np.array(
        [c.path == best_container.path or c in dense_neighbours for c in containers]
    )
    region = _find_content_region(
        best_container, np.vstack([weighted, in_dense_container]) * is_sibling
    )
    in_region = is_sibling | [line.element.article is region.article for line in lines]
    in_region[: region.first_line] = in_region[region.end_line :] = False
    return _get_region_lines(
        region,
        lines,
        in_region & _expand_dense_selection(region, lines, is_dense & in_region),
    )


def _find_content_region(best_container: Element, sibling_stats: np.ndarray) -> Element:
    """Find the element enclosing the content from sibling character, tag and dense-line counts."""
    prefix_sums = np.cumsum(np.column_stack([np.zeros(3), sibling_stats]), axis=1)

    def sum_stats(element: Element) -> np.ndarray:
        return (
            prefix_sums[:, min(element.end_line, sibling_stats.shape[1])]
            - prefix_sums[:, element.first_line]
        )

    region = ancestor = best_container
    while ancestor := ancestor.parent:
        region_chars, region_tags, _ = region_stats = sum_stats(region)
        extra_chars, extra_tags, extra_dense_lines = sum_stats(ancestor) - region_stats
        is_dense_enough = (
            extra_chars * region_tags >= _SIBLING_DENSITY * region_chars * extra_tags
        )
        if (
            extra_dense_lines
            or is_dense_enough
            and extra_chars >= _SIBLING_SHARE * region_chars
        ):
            region = ancestor
    return region


def _expand_dense_selection(
    region: Element, lines: list[Line], is_dense: np.ndarray
) -> np.ndarray:
    """Select headlines, lines between dense lines, and lines sharing a container path with one."""
    dense_indices = np.flatnonzero(is_dense)
    if not len(dense_indices):
        return np.ones(len(lines), bool)
    paths = [
        _find_non_table_ancestor(line.element.container, region).path for line in lines
    ]
    content_paths = {region.path, *compress(paths, is_dense)}
    is_selected = np.array([path in content_paths for path in paths]) | list(
        map(_is_headline, lines)
    )
    is_selected[dense_indices[0] : dense_indices[-1]] = True
    return is_selected


def _find_non_table_ancestor(container: Element, region: Element) -> Element:
    """Skip table containers: cells are inherently sparse, so the surrounding text is used instead."""
    while container.tag in _TABLE_TAGS and container is not region:
        container = container.parent.container
    return container


def _is_headline(line: Line) -> bool:
    return line.element.is_title and _is_content_candidate(line)


def _get_region_lines(
    region: Element, lines: list[Line], is_selected: np.ndarray
) -> Iterator[Line]:
    """Yield a region's selected lines and any headline directly above it, excluding navigation."""
    has_headline_above = region.first_line > 0 and _is_headline(
        lines[region.first_line - 1]
    )
    region_lines = lines[region.first_line : region.end_line]
    if has_headline_above and not any(map(_is_headline, region_lines)):
        yield lines[region.first_line - 1]
    # Keep a link between two paragraphs. Treat consecutive, leading or trailing links as navigation.
    has_prose = [
        False,
        *(_count_prose_chars(line) > line.link_chars // 4 for line in region_lines),
        False,
    ]
    for i, line in compress(
        enumerate(region_lines, 1), is_selected[region.first_line :]
    ):
        is_text = has_prose[i] or has_prose[i - 1] and has_prose[i + 1]
        if (is_text or _is_headline(line)) and _is_content_candidate(line):
            yield line
