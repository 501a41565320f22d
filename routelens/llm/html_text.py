"""Main text extraction from HTML (Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios")."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from routelens.llm.html_lines import (
    HEADING_TAGS,
    PROSE_CHARS,
    Element,
    Line,
    parse_lines,
)
from routelens.llm.rows import limit_arrow_batches


def extract_main_text(
    pages: DataFrame, html_column: str = "html", smoothing: float = 1.0
) -> DataFrame:
    """Add a `text` column with each page's main content blocks, in order and separated by newlines.

    Each line's text-to-tag ratio is smoothed with a Gaussian kernel (sigma of `smoothing` lines) and clustered into
    high and low. High-ratio lines mark the content region. Short lines in that region are kept, while menus, ads,
    comments and other boilerplate are removed. A line break ends a block.

    Rows are processed independently, without truncation or a shuffle, so null ids and duplicate rows are allowed.
    Malformed HTML is parsed on a best-effort basis. Pages that are null, empty or have no content give an empty string.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        htmls = (
            (html.as_py() or b"").decode(errors="replace")
            for html in batch.cast(pa.binary())
        )
        return pa.array(
            [extract_page_text(html, smoothing) for html in htmls], pa.string()
        )

    limit_arrow_batches(pages.sparkSession)
    return pages.withColumn("text", extract(html_column))


def extract_page_text(html: str, smoothing: float = 1.0) -> str:
    """Extract the main text from a single HTML page."""
    lines = parse_lines(html)
    candidate_mask = _content_candidate_mask(lines)
    if not candidate_mask.any():
        return ""
    ratios = [
        (len(line.text) - line.link_chars + 1) / max(line.tags, 1) for line in lines
    ]
    # Dampen the ratios so that a single very long paragraph does not form its own cluster.
    ratios = np.sqrt(np.minimum(ratios, PROSE_CHARS)) * candidate_mask
    smoothed = _smooth(ratios, smoothing)
    threshold = _two_means_threshold(smoothed)
    dense_mask = (np.minimum(smoothed, ratios) >= threshold) | (ratios == ratios.max())
    return "\n".join(
        lines[i].text
        for i in _find_content_range(lines, candidate_mask, dense_mask)
        if candidate_mask[i]
    )


def _content_candidate_mask(lines: Sequence[Line]) -> np.ndarray:
    """Return a mask of the lines that may be content. All other lines are treated as markup with no text."""
    # An element whose name suggests boilerplate is still allowed if it has a title and more text than the unflagged
    # elements. If no unflagged element has a title, a few paragraphs of text are enough.
    char_counts = Counter()
    for line in lines:
        char_counts[line.block.suspect] += (
            0 if _is_boilerplate(line) else len(line.text)
        )
    with_title = {line.block.suspect for line in lines if line.block.tag == "h1"}
    char_threshold = (
        char_counts[None]
        if None in with_title
        else min(char_counts[None], 3 * PROSE_CHARS)
    )
    with_prose = {line.block.suspect for line in lines if line.block.tag == "p"}
    allowed = {None} | {
        suspect
        for suspect in with_title & with_prose
        if char_counts[suspect] > char_threshold
    }
    mask = np.array(
        [line.block.suspect in allowed and not _is_boilerplate(line) for line in lines],
        bool,
    )

    articles = {
        line.block.article for line in compress(lines, mask) if line.block.tag == "h1"
    } - {None}
    return (
        mask & [line.block.article in articles for line in lines] if articles else mask
    )


def _is_boilerplate(line: Line) -> bool:
    if line.block.is_furniture or line.in_discussion:
        return True
    if line.block.tag in HEADING_TAGS:
        return False
    max_link_density = (
        (1.0 if line.block.article else 0.8) if line.block.tag == "p" else 0.5
    )
    return line.block.in_title_area or line.link_chars > max_link_density * len(
        line.text
    )


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def _two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint between the optimal 2-means centroids. A zero is added to anchor the low cluster."""
    sorted_values = np.sort(np.append(values, 0))
    n_below = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    n_above = len(sorted_values) - n_below
    low_means = prefix_sums[:-1] / n_below
    high_means = (prefix_sums[-1] - prefix_sums[:-1]) / n_above
    best_split = np.argmax(n_below * n_above * (high_means - low_means) ** 2)
    return (low_means[best_split] + high_means[best_split]) / 2


def _find_content_range(
    lines: Sequence[Line], candidate_mask: np.ndarray, dense_mask: np.ndarray
) -> range:
    """Return the line range from the title to the end of the main container and any dense ones that continue it.

    The main container is the one with the most dense text. Containers with a title and multiple paragraphs take
    priority, regardless of how long the others are.
    """
    dense_chars = Counter()
    paragraph_counts = Counter()
    for line in compress(lines, dense_mask):
        dense_chars[line.block.container] += len(line.text)
        paragraph_counts[line.block.container] += (
            line.block.tag not in HEADING_TAGS and len(line.text) >= PROSE_CHARS
        )
    with_title = [
        line.block.container
        for line in compress(lines, candidate_mask)
        if line.block.tag == "h1"
    ]
    preferred = [
        container
        for container in with_title
        if paragraph_counts[container] > 1 and container.tag != "body"
    ]
    main = max(preferred or dense_chars, key=dense_chars.get)
    containers = {
        container
        for container in dense_chars
        if _is_content_continuation(main, container)
    }
    # A single-line container acts as a paragraph, so include its matching siblings regardless of their length.
    if (
        main.parent
        and main.parent.container.tag != "body"
        and sum(line.block.container is main for line in lines) == 1
    ):
        containers.update(
            line.block.container
            for line in lines
            if _are_matching_siblings(main, line.block.container)
        )
    content_indices = [
        i
        for i in np.flatnonzero(candidate_mask)
        if lines[i].block.container in containers
    ]
    return range(
        _find_title_index(lines, candidate_mask, content_indices[0]),
        content_indices[-1] + 1,
    )


def _find_title_index(
    lines: Sequence[Line], candidate_mask: np.ndarray, start: int
) -> int:
    """Return the index of the heading for the content beginning at line `start`, or `start` if there is none.

    A heading separated from the content by boilerplate only counts if it is in the directly enclosing container.
    Headings further out are assumed to be the site name.
    """
    content = lines[start].block.container
    seen_boilerplate = False
    for i in range(start, -1, -1):
        block = lines[i].block
        if not candidate_mask[i]:
            seen_boilerplate = True
        elif seen_boilerplate:
            scope = (
                block.container.parent.container
                if block.in_title_area
                else block.container
            )
            encloses_content = (
                scope.tag != "body"
                and content.parent is not None
                and content.parent.container is scope
            )
            return i if block.tag == "h1" and encloses_content else start
        elif block.tag in ("h1", "h2"):
            return i
    return start


def _is_content_continuation(main: Element, other: Element) -> bool:
    """Check whether `other` is the main container, a matching sibling, or its direct parent or child container."""
    is_nested = any(
        inner.parent is not None
        and inner.parent.container is outer
        and outer.tag != "body"
        for inner, outer in ((main, other), (other, main))
    )
    return is_nested or _are_matching_siblings(main, other)


def _are_matching_siblings(left: Element, right: Element) -> bool:
    return (left.parent, left.tag, left.kind) == (right.parent, right.tag, right.kind)
