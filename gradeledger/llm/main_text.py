"""Extract the main text of web pages using their line-block distribution (Chen, 2010).

Once markup is stripped, an article is a run of long lines, while the surrounding boilerplate is short, link-heavy
or distant. Text density, the text length summed over a sliding window of lines, therefore rises sharply where the
article begins and drops to zero where it ends.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from gradeledger.llm.batches import make_text_udf, pickle_module_by_value
from gradeledger.llm.page_lines import Line, strip_markup

pickle_module_by_value(__name__)

MAX_LINK_DENSITY = 0.7


def _content_length(line: Line | None) -> int:
    """Count a line's non-link characters. Headlines count in full; blank and other link-heavy lines count as zero."""
    if line is None:
        return 0
    if line.is_headline:
        return len(line.text)
    return (
        0
        if line.linked > MAX_LINK_DENSITY * len(line.text)
        else len(line.text) - line.linked
    )


def _select_semantic_content(lines: list[Line]) -> list[Line]:
    """Narrow to lines in `main`, then `article` elements, if they contain a headline or over a third of the text."""
    for predicate in (lambda line: line.box.in_main, lambda line: line.box.in_article):
        candidates = list(filter(predicate, lines))
        if any(line.is_headline for line in candidates) or 3 * sum(
            map(_content_length, candidates)
        ) > sum(map(_content_length, lines)):
            lines = candidates
    return lines


def _pad_between_containers(lines: list[Line], window: int) -> Iterator[Line | None]:
    """Insert `window` blank lines between containers, except after headlines, to simulate an indented page's markup."""
    for prev_line, line in zip([None, *lines], lines):
        if prev_line and prev_line.box is not line.box and not prev_line.is_headline:
            yield from [None] * window
        yield line


def _iter_density_regions(
    lines: list[Line | None], window: int
) -> Iterator[tuple[int, list[Line]]]:
    """Yield the peak density and the lines of each contiguous region of nonzero text density."""
    padding = [0] * (window - 1)
    prefix_sums = list(
        accumulate([*padding, *map(_content_length, lines), *padding], initial=0)
    )
    densities = [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window:])
    ]
    for has_text, group in groupby(
        range(len(densities)), key=lambda end: densities[end] > 0
    ):
        if has_text:
            window_ends = list(group)
            yield max(densities[end] for end in window_ends), lines[
                window_ends[0] : window_ends[-1] - window + 2
            ]


def main_text(html: str | None, window: int = 3, min_peak_ratio: float = 0.5) -> str:
    """Return a page's main content, one text block per line.

    A region qualifies if it has text below a headline, or if its peak density is at least `min_peak_ratio` of the
    highest peak. The threshold is relative, so short articles are detected as well as long ones. Other regions ending
    in the same container are also kept, since content may resume after a gap such as a list of links.
    """
    lines = _select_semantic_content(strip_markup(html or ""))
    regions = list(
        _iter_density_regions(list(_pad_between_containers(lines, window)), window)
    )
    threshold = min_peak_ratio * max((peak for peak, _ in regions), default=0)
    content_containers = {
        region[-1].box
        for peak, region in regions
        if peak >= threshold or any(line.is_headline for line in region[:-1])
    }
    return "\n".join(
        line.text
        for _, region in regions
        if region[-1].box in content_containers
        for line in region
    )


def extract_main_text(
    pages: DataFrame, window: int = 3, min_peak_ratio: float = 0.5
) -> DataFrame:
    """Add a `text` column by applying `main_text` to each row's full `html`. Requires no shuffle.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null, empty and
    boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis. Rows are
    processed independently, so duplicates are preserved. Regions with tied peak densities are all kept.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                main_text(html, window, min_peak_ratio)
                for html in html_batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn("text", make_text_udf(extract_batch, "string")("html"))
