"""Main-text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and two-means clustering finds the
threshold between content and boilerplate. The content lines then determine the region to keep. Its
boundaries follow the enclosing elements, because a threshold alone drops headings and short
paragraphs. Link text and text marked up as boilerplate are excluded from the character counts.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import with_text_features
from tillhouse.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines

# Maximum distance in lines from a headline to its text, and the score multiplier for that text.
NEAR_LINES = 3
HEADLINE_BONUS = 4


def extract_main_text(
    pages_df: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    sigma: float = 1.0,
) -> DataFrame:
    """Add or replace `output_col` with each page's article text, one block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, and whitespace within a block is collapsed to a
    single space. `sigma` is the smoothing width, in lines. Pages are not truncated, malformed HTML
    is tolerated, and a null page or one without an article yields an empty string. Rows are
    processed independently, so duplicate rows and empty DataFrames pass through.
    """

    def extract_batch(pages: pa.Array) -> list[list[str]]:
        return [[extract_article(page, sigma) for page in pages.to_pylist()]]

    return with_text_features(
        pages_df, html_col, extract_batch, pa.schema({output_col: pa.string()})
    )


def extract_article(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines, elements = parse_lines(html)
    text_chars = np.array([max(0, len(line.text) - line.link_chars) for line in lines])
    is_headline = np.array([line.element.tag == "h1" for line in lines], bool)
    is_eligible = _non_boilerplate_mask(lines, elements, text_chars, is_headline)
    text_chars = text_chars * is_eligible
    if not text_chars.any():
        return ""
    ratios = text_chars / np.array([max(1, line.tags) for line in lines])
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    is_dense = smoothed >= min(
        cluster_threshold(smoothed), smoothed[text_chars > 0].max()
    )
    content_chars = text_chars * is_dense
    headline_indices = np.flatnonzero(is_headline & is_eligible)
    region_mask = is_eligible & _content_region_mask(
        lines, elements, content_chars, headline_indices
    )
    for tag in ("main", "article"):
        tag_mask = region_mask & _coverage_mask(
            [x for x in elements if x.tag == tag], len(lines)
        )
        if _is_article(tag_mask, region_mask, content_chars, is_headline):
            region_mask = tag_mask
    return "\n".join(line.text for line, is_kept in zip(lines, region_mask) if is_kept)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return a Gaussian moving average, renormalised over the available neighbours at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    averages = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return averages[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper two-means cluster, with the lower centroid fixed at zero."""
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(
        1, len(descending) + 1
    )
    return descending[np.argmax(explained_sum_squares)]


def _coverage_mask(elements: list[Element], num_lines: int) -> np.ndarray:
    """Return a mask of the lines inside any of `elements`, which must be in document order."""
    mask, max_end = np.zeros(num_lines, bool), 0
    for element in elements:
        if element.end > max_end:
            mask[element.start : element.end], max_end = True, element.end
    return mask


def _is_article(
    tag_mask: np.ndarray,
    region_mask: np.ndarray,
    content_chars: np.ndarray,
    is_headline: np.ndarray,
) -> bool:
    """Check that the lines in `tag_mask` are the article, not teasers beside the headline's text."""
    tagged_chars = content_chars[tag_mask].sum()
    is_headline_outside = (
        is_headline[region_mask].any() and not is_headline[tag_mask].any()
    )
    return tagged_chars > 0 and not (
        is_headline_outside and 3 * tagged_chars < content_chars[region_mask].sum()
    )


def _non_boilerplate_mask(
    lines: list[Line],
    elements: list[Element],
    text_chars: np.ndarray,
    is_headline: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines that are neither marked up as boilerplate nor in a link list."""
    cumulative_chars = [0, *accumulate(text_chars.tolist())]
    cumulative_headlines = [0, *accumulate(is_headline.tolist())]

    def wraps_article(element: Element) -> bool:
        num_chars = cumulative_chars[element.end] - cumulative_chars[element.start]
        has_headline = (
            cumulative_headlines[element.end] > cumulative_headlines[element.start]
        )
        return (
            has_headline
            and 2 * num_chars > cumulative_chars[-1]
            and element.end - element.start > 2
        )

    boilerplate = [x for x in elements if x.is_furniture and not wraps_article(x)]
    headers = [x for x in boilerplate if "header" in f"{x.tag} {x.classes}"]
    non_headers = [x for x in boilerplate if "header" not in f"{x.tag} {x.classes}"]
    articles = [x for x in elements if x.tag in ("article", "main")]
    is_heading = np.array([line.element.tag in HEADING_TAGS for line in lines], bool)
    is_title = is_heading & _coverage_mask(articles, len(lines))
    # The first headline may be the site name, but later ones are treated as article titles.
    is_title[np.flatnonzero(is_headline)[1:]] = True
    is_boilerplate = _coverage_mask(non_headers, len(lines)) | (
        _coverage_mask(headers, len(lines)) & ~is_title
    )
    is_link = np.array(
        [
            line.link_chars > 0.6 * len(line.text) and line.element.tag != "p"
            for line in lines
        ],
        bool,
    )
    return ~is_boilerplate & (is_title | ~is_link)


def _content_region_mask(
    lines: list[Line],
    elements: list[Element],
    content_chars: np.ndarray,
    headline_indices: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines in the main content container and any siblings that continue it."""
    main_container = _find_main_container(lines, content_chars, headline_indices)
    enclosing = [
        x
        for x in elements
        if x.start <= main_container.start and main_container.end <= x.end
    ]
    if articles := [element for element in enclosing if element.tag == "article"]:
        return _coverage_mask(articles[-1:], len(lines))

    is_prose = np.array([2 * line.link_chars < len(line.text) for line in lines])
    has_headline = (
        (main_container.start <= headline_indices)
        & (headline_indices < main_container.end)
    ).any()
    containers = {
        main_container,
        *(
            x
            for x in elements
            if _is_continuation(x, main_container, has_headline, is_prose)
        ),
    }
    in_containers = np.array([line.container in containers for line in lines])
    first, last = np.flatnonzero(in_containers & (is_prose | (content_chars > 0)))[
        [0, -1]
    ]
    region_mask = np.zeros(len(lines), bool)
    region_mask[first : last + 1] = True
    preceding_headlines = headline_indices[
        (first - NEAR_LINES <= headline_indices) & (headline_indices < first)
    ]
    if len(preceding_headlines) and not has_headline:
        headline_idx = preceding_headlines[-1]
        has_lead = lines[headline_idx].container is main_container.container
        region_mask[headline_idx : first if has_lead else headline_idx + 1] = True
    return region_mask


def _find_main_container(
    lines: list[Line], content_chars: np.ndarray, headline_indices: np.ndarray
) -> Element:
    """Return the container with the most content, boosting those that follow a headline.

    The boost helps an article outrank long reader comments.
    """
    chars_by_container: Counter[Element] = Counter()
    for line, num_chars in zip(lines, content_chars.tolist()):
        if num_chars:
            chars_by_container[line.container] += num_chars
    boosted = set()
    for headline_idx in headline_indices:
        nearby_indices = (
            headline_idx
            + 1
            + np.flatnonzero(content_chars[headline_idx + 1 :][:NEAR_LINES])
        )
        following = [lines[i].container for i in nearby_indices]
        boosted.update(
            following[:1],
            (x for x in following if x.container is lines[headline_idx].container),
        )
    return max(
        chars_by_container,
        key=lambda x: chars_by_container[x] * (HEADLINE_BONUS if x in boosted else 1),
    )


def _is_continuation(
    candidate: Element, main: Element, has_headline: bool, is_prose: np.ndarray
) -> bool:
    """Check whether `candidate` is a matching sibling of `main` that continues the same article."""
    if (candidate.parent, candidate.tag, candidate.classes) != (
        main.parent,
        main.tag,
        main.classes,
    ):
        return False
    if main.tag == "section":
        return True
    # Layout table cells and classless children of the body match each other even when unrelated.
    is_layout = main.tag == "td" or not (
        main.classes or (main.parent and main.parent.parent)
    )
    is_same_shape = (candidate.end - candidate.start == 1) == (
        main.end - main.start == 1
    )
    is_all_prose = is_prose[candidate.start : candidate.end].all()
    return is_same_shape and is_all_prose and not (has_headline or is_layout)
