"""Extract the main text of web pages from the distribution of their line blocks (Chen, 2009).

With the markup stripped, a page is a sequence of lines, with blank lines where its layout changes.
Text lengths are summed over a sliding window of lines. The sums rise sharply where an article begins
and drop to zero where it ends, and the text in between is kept. Pages are independent, so there is
no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length

from demandloom.llm.html_lines import Container, Line, split_lines
from demandloom.llm.tables import read_pages

WINDOW_LINES = 3
SURGE_CHARS = 80

# Weight multiplier for text in an ``article`` or ``main``, applied again in a region with a title.
_PROMINENCE = 5
_MENU_LINKS = 3


class _Region(NamedTuple):
    """A grouping key for the containers of one text, and whether the page marks them as content."""

    key: Hashable
    in_article: bool = False
    is_marked: bool = False


def find_content_spans(
    lengths: Sequence[int], window: int = WINDOW_LINES, surge: int = SURGE_CHARS
) -> list[range]:
    """Return the line ranges in which the sliding window sum reaches the threshold.

    The threshold is ``surge``, or the page's maximum sum if that is lower. Each range spans the text
    of a whole run of non-zero sums, and ends at a window without text.
    """
    sums = [sum(lengths[line : line + window]) for line in range(len(lengths))]
    surge = min(surge, max(sums, default=0))
    spans = []
    for has_text, run in groupby(range(len(sums)), lambda line: sums[line] > 0):
        lines = [line for line in run if lengths[line]]
        if has_text and max(sums[line] for line in lines) >= surge:
            spans.append(range(lines[0], lines[-1] + 1))
    return spans


def extract_main_text(
    page: str | None, window: int = WINDOW_LINES, surge: int = SURGE_CHARS
) -> str:
    """Return the article's blocks in order, one per line, or "" if the page is null or has no text.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    If several regions have content spans, the text runs from the first to the last span of the
    region with the highest total weight.
    """
    lines, containers = split_lines(page or "")
    regions = _assign_regions(containers)
    padded_lines = _pad_region_boundaries(lines, regions, window)
    title_regions = {
        region for line, region in filter(None, padded_lines) if line.is_title
    }
    lengths = [
        _weight(*entry, entry[1] in title_regions) if entry else 0
        for entry in padded_lines
    ]
    spans = find_content_spans(lengths, window, surge)
    region_weights = Counter()
    for span in spans:
        region_weights[padded_lines[span.start][1]] += sum(
            lengths[span.start : span.stop]
        )
    if not spans:
        return ""
    ((main_region, _),) = region_weights.most_common(1)
    main_idx = [
        i for i, span in enumerate(spans) if padded_lines[span.start][1] == main_region
    ]
    return "\n".join(
        padded_lines[line][0].text
        for span in spans[main_idx[0] : main_idx[-1] + 1]
        for line in span
    )


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text``, the main text of each row's ``html``, and its length ``n_chars``."""

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array([extract_main_text(page.as_py()) for page in html], pa.string())

    extracted_df = pages.withColumn("text", main_text("html"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page, with boilerplate removed."""
    return with_main_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "text", "n_chars"
    )


def _assign_regions(containers: list[Container]) -> dict[Container, _Region]:
    """Map containers to regions, grouping those in one ``article`` and siblings of the same kind."""
    regions = {containers[0]: _Region(containers[0])}
    for node in containers[1:]:
        parent_region = regions[node.parent]
        if parent_region.in_article or node.tag == "td" and not node.has_blocks:
            regions[node] = parent_region
        elif node.tag in ("article", "main"):
            regions[node] = _Region(node, node.tag == "article", True)
        elif (
            node.parent.parent
            and not node.labels
            and (node.tag == "section" or not node.has_blocks)
        ):
            regions[node] = parent_region
        elif node.labels or node.tag == "section" or not node.has_blocks:
            regions[node] = _Region(
                (node.parent, node.tag, node.labels), False, parent_region.is_marked
            )
        else:
            regions[node] = _Region(node, False, parent_region.is_marked)
    return regions


def _pad_region_boundaries(
    lines: list[Line], regions: dict[Container, _Region], window: int
) -> list[tuple[Line, _Region] | None]:
    """Pair each line with its region, inserting ``window`` blank lines wherever the region changes.

    A title outside an article takes the next line's region. Runs of several links are treated as
    menus and dropped.
    """
    runs = [
        (is_link_run, list(run)) for is_link_run, run in groupby(lines, _is_link_heavy)
    ]
    lines = [
        line
        for is_link_run, run in runs
        if not is_link_run or sum(line.n_links for line in run) < _MENU_LINKS
        for line in run
    ]
    padded_lines = []
    for line, next_line in zip(lines, [*lines[1:], *lines[-1:]]):
        region = regions[line.box]
        if line.is_title and not region.in_article:
            region = regions[next_line.box]
        if padded_lines and padded_lines[-1][1] != region:
            padded_lines += [None] * window
        padded_lines.append((line, region))
    return padded_lines


def _is_link_heavy(line: Line) -> bool:
    """Return True for a non-title line that is mostly links, allowing one separator per link."""
    link_length = line.link_chars + len(" | ") * line.n_links
    return link_length >= 0.8 * len(line.text) and not line.is_title


def _weight(line: Line, region: _Region, region_has_title: bool) -> int:
    if _is_link_heavy(line) and not region.in_article:
        return 0
    return len(line.text) * _PROMINENCE ** (region.is_marked + region_has_title)
