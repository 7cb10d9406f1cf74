"""Select the main content region from a page's remaining lines."""

import math
from collections.abc import Iterable

from kudoscope.llm.html_lines import Line, Region


def filter_lines(lines: Iterable[Line], keep_mask: Iterable[bool]) -> list[Line]:
    """Filter lines by `keep_mask`, recomputing `shared_boxes` against the previous kept line."""
    result, depth = [], math.inf
    for line, keep in zip(lines, keep_mask):
        depth = min(depth, line.shared_boxes)
        if keep:
            result.append(
                line
                if depth == line.shared_boxes
                else line._replace(shared_boxes=depth)
            )
            depth = math.inf
    return result


def select_main_lines(lines: list[Line]) -> list[Line]:
    """Return the lines in the `<article>` or `<main>` region, or else in the headline's container.

    A region qualifies if it contains the headline or at least half of the text. The headline is
    always kept.
    """
    headline_region = max(
        (line.region for line in lines if line.is_headline), default=-1
    )
    for region in (Region.ARTICLE, Region.MAIN):
        region_lines = (line for line in lines if line.region >= region)
        if headline_region >= region or 2 * _text_length(region_lines) >= _text_length(
            lines
        ):
            return [
                line
                for line in lines
                if line.region >= region
                or (line.is_headline and line.region == headline_region)
            ]
    if headline_region < 0:
        return lines
    # An article may continue in other containers with the same style, e.g. after an advert.
    styles = {line.box_style for line in _find_headline_container(lines)}
    return [line for line in lines if line.box_style in styles or line.is_headline]


def _text_length(lines: Iterable[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _find_headline_container(lines: list[Line]) -> list[Line]:
    """Find the smallest container with the first headline and over half of the other text."""
    start = next(index for index, line in enumerate(lines) if line.is_headline)
    end = start + 1
    chars_needed = (_text_length(lines) - len(lines[start].text)) / 2
    # Container depth at the boundary before each line, with -1 as a sentinel at both page ends.
    boundary_depths = [-1, *(line.shared_boxes for line in lines[1:]), -1]
    while (
        chars_needed >= 0
        and (depth := max(boundary_depths[start], boundary_depths[end])) >= 0
    ):
        while boundary_depths[start] >= depth:
            start -= 1
            chars_needed -= len(lines[start].text)
        while boundary_depths[end] >= depth:
            chars_needed -= len(lines[end].text)
            end += 1
    return lines[start:end]
