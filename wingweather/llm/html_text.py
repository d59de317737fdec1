"""Main content extraction using text-to-tag ratios (based on Weninger, Hsu and Han, WWW 2010).

Articles have a high text-to-tag ratio and menus a low one. Each line's ratio is smoothed over its
neighbours, and the lines are clustered into dense and sparse. The dense lines determine which
element contains the article. The content region is then expanded within that element to retain
headings and short paragraphs.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wingweather.llm.batches import make_text_udf
from wingweather.llm.corpus import only, read_table
from wingweather.llm.html_lines import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Line,
    parse_html_lines,
)

# Weight of text outside `main` and `article` elements, on pages that mark their content with them.
_OUTSIDE_WEIGHT = 0.1
_MAX_LINK_DENSITY = 0.7
# A headline inside an element, or up to this many lines before it, multiplies the element's score.
_MAX_HEADLINE_DISTANCE = 3
_HEADLINE_BONUS = 4


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Return each row's `page_id` and `url`, the main `text` of its full `html`, and `n_chars`.

    The text has one line per block, with character references decoded and whitespace collapsed.
    `sigma` is the smoothing bandwidth, in lines. Null HTML or a boilerplate-only page yields an
    empty string; malformed markup is parsed on a best-effort basis. Ties between regions go to the
    first. Rows are processed independently, so null ids and duplicate rows pass through, and empty
    input returns an empty result.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive.")

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [main_text(html or "", sigma) for html in html_batch.to_pylist()]

    text = make_text_udf(extract_batch, "string")(F.col("html")).alias("text")
    extracted_df = only(pages, "page_id", "url", "html").select("page_id", "url", text)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page, removing menus, ads, comments and markup."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def main_text(html: str, sigma: float = 1.0) -> str:
    lines, elements = parse_html_lines(html)
    not_boilerplate = ~_boilerplate_mask(lines, elements)
    text_lengths = (
        np.array([max(len(line.text) - line.linked, 0) for line in lines])
        * not_boilerplate
    )
    if not text_lengths.any():
        return ""
    in_main = np.array([line.element.in_main for line in lines])
    if text_lengths[in_main].any():
        text_lengths = text_lengths * np.where(in_main, 1.0, _OUTSIDE_WEIGHT)

    ratios = gaussian_smooth(
        text_lengths / np.maximum([line.tags for line in lines], 1), sigma
    )
    is_dense = (text_lengths > 0) & (
        ratios >= min(cluster_threshold(ratios), ratios[text_lengths > 0].max())
    )

    scores: Counter[Element] = Counter()
    for i in np.flatnonzero(is_dense):
        scores[_candidate_container(lines[i])] += text_lengths[i]
    is_headline = not_boilerplate & [line.element.tag == "h1" for line in lines]
    for container in scores:
        if is_headline[
            max(
                container.lines.start - _MAX_HEADLINE_DISTANCE, 0
            ) : container.lines.stop
        ].any():
            scores[container] *= _HEADLINE_BONUS

    is_eligible = not_boilerplate & [not _is_menu_entry(line) for line in lines]
    content_indices = _select_content_lines(
        lines, elements, scores.most_common(1)[0][0], is_dense, is_eligible
    )
    if content_indices and not is_headline[content_indices].any():
        preceding_indices = range(
            max(content_indices[0] - _MAX_HEADLINE_DISTANCE, 0), content_indices[0]
        )
        content_indices = [i for i in preceding_indices if is_headline[i]][
            -1:
        ] + content_indices
    return "\n".join(lines[i].text for i in content_indices)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel over available neighbours at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in an exact k-means clustering with k = 2.

    Values are clustered on a log scale so a single huge paragraph does not form its own cluster.
    """
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    prefix_sums = np.cumsum(np.log1p(sorted_values))
    lower_sizes = np.arange(1, len(sorted_values))
    split_scores = (
        prefix_sums[:-1] ** 2 / lower_sizes
        + (prefix_sums[-1] - prefix_sums[:-1]) ** 2 / lower_sizes[::-1]
    )
    return sorted_values[split_scores.argmax() + 1]


def _boilerplate_mask(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return a mask of the lines that the markup identifies as boilerplate.

    Some sites wrap the whole page in a form or in a container named after its sidebar. An element
    is therefore exempt if it contains `main`, or the first headline and most of the page's text.
    """
    text_offsets = np.cumsum([0, *(len(line.text) - line.linked for line in lines)])
    headline_index = next(
        (i for i, line in enumerate(lines) if line.element.tag == "h1"), -1
    )
    main_spans = [
        element.lines for element in elements if element.tag == "main" and element.lines
    ]
    article_spans = [
        e.lines for e in elements if e.article is e and e.lines and not e.is_furniture
    ]

    def is_page_wrapper(span: range) -> bool:
        has_most_text = (
            2 * (text_offsets[span.stop] - text_offsets[span.start]) > text_offsets[-1]
        )
        has_article = not article_spans or article_spans[0].start in span
        return bool(main_spans and main_spans[0].start in span) or (
            has_most_text and has_article and headline_index in span and len(span) > 2
        )

    boilerplate_spans = [
        e.lines for e in elements if e.is_furniture and not is_page_wrapper(e.lines)
    ]
    return _span_mask(boilerplate_spans, len(lines))


def _candidate_container(line: Line) -> Element:
    """Return the element that would contain the article if this line were part of it."""
    block = line.element
    if block.article:
        return block.article
    container = block.container
    while len(container.lines) == 1 and not container.is_page:
        if block.tag in PARAGRAPH_TAGS and container.parent.container.is_page:
            break
        container = container.parent.container
    return container


def _select_content_lines(
    lines: list[Line],
    elements: list[Element],
    container: Element,
    is_dense: np.ndarray,
    is_eligible: np.ndarray,
) -> list[int]:
    """Return the content line indices of `container` and of siblings that continue the article."""

    def continues_article(element: Element) -> bool:
        if (element.parent, element.tag, element.classes) != (
            container.parent,
            container.tag,
            container.classes,
        ):
            return False
        span = slice(element.lines.start, element.lines.stop)
        dense_indices = [
            i
            for i in element.lines
            if is_dense[i] and _candidate_container(lines[i]) is element
        ]
        is_prose = (
            is_eligible[span].all()
            and sum(lines[i].element.tag == "p" for i in dense_indices) > 1
        )
        return is_prose or (
            not element.article and (bool(element.classes) or element.tag == "section")
        )

    article_parts = {container, *filter(continues_article, elements)}
    eligible_indices = np.flatnonzero(
        is_eligible & _span_mask([part.lines for part in article_parts], len(lines))
    )
    content_indices = [
        i
        for i in eligible_indices.tolist()
        if _candidate_container(lines[i]) in article_parts
    ]
    if container.article:
        return content_indices

    # A generic container may include unmarked boilerplate, so trim it to its own paragraphs. If
    # the article has neither a container nor paragraphs, trim the page to its dense lines.
    paragraph_indices = [
        i for i in content_indices if lines[i].element.tag in PARAGRAPH_TAGS
    ]
    if 2 * _total_text_length(lines, paragraph_indices) > _total_text_length(
        lines, content_indices
    ):
        content_indices = paragraph_indices
    elif container.is_page:
        content_indices = [i for i in content_indices if is_dense[i]]
    while (
        len(content_indices) > 1
        and lines[content_indices[-1]].element.tag in HEADING_TAGS
    ):
        content_indices.pop()
    return [
        i
        for i in eligible_indices.tolist()
        if content_indices and content_indices[0] <= i <= content_indices[-1]
    ]


def _is_menu_entry(line: Line) -> bool:
    is_prose = line.element.tag in HEADING_TAGS or line.element.tag == "p"
    return line.linked > _MAX_LINK_DENSITY * len(line.text) and not is_prose


def _total_text_length(lines: list[Line], indices: list[int]) -> int:
    return sum(len(lines[i].text) for i in indices)


def _span_mask(spans: list[range], line_count: int) -> np.ndarray:
    deltas = np.zeros(line_count + 1, int)
    for span in spans:
        deltas[span.start] += 1
        deltas[span.stop] -= 1
    return np.cumsum(deltas)[:-1] > 0
