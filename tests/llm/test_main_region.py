"""Test that pages without article markup are narrowed to the container around their headline."""

import pytest

from kudoscope.llm.html_lines import parse_html
from kudoscope.llm.main_region import filter_lines, select_main_lines
from kudoscope.llm.page_differencing import extract_main_text
from tests.llm.corpus import PAGE_SCHEMA, generate_text, collect_sorted_rows, table

BODY = "a body that is longer than all the rest"


def main_text(html):
    lines = parse_html(html.replace("BODY", BODY)).lines
    main_lines = select_main_lines(
        filter_lines(lines, (not line.is_furniture for line in lines))
    )
    return " ".join(line.text for line in main_lines).replace(BODY, "BODY")


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", ""),
        ("<div><h1>T</h1></div>", "T"),
        ("<div id=a>no headline</div><div id=b>BODY</div>", "no headline BODY"),
        (
            "<div id=a>buy</div><div id=b><h1>T</h1>BODY</div><div id=c>me too</div>",
            "T BODY",
        ),
        (
            "<table><tr><td id=a>buy<td id=b><h1>T</h1><p>BODY<td id=c>me too</table>",
            "T BODY",
        ),
        (
            "<div id=a><div id=b><h1>T</h1>by me</div><div id=c>BODY</div></div>buy",
            "T by me BODY",
        ),
        ("<div class=a><h1>T</h1>BODY</div>buy<div class=a>more</div>", "T BODY more"),
        ("<section><h1>T</h1>BODY</section><section>more</section>", "T BODY more"),
        ("<div id=a><h1>T</h1>BODY</div><div id=b><nav>up</nav>me too</div>", "T BODY"),
        ("<div id=a><h1>T</h1>short</div><div id=b>BODY</div>", "T short BODY"),
    ],
)
def test_selects_smallest_container_with_headline_and_most_text(html, expected):
    assert main_text(html) == expected


def test_handles_deeply_nested_containers():
    assert main_text("<div>x" * 50_000 + "<h1>T</h1>") == "x " * 25_001 + "T"


def test_differencing_finds_article_container_when_boilerplate_dominates(spark):
    def generate_line(seed, num_words):
        return " ".join(generate_text(seed, num_words).split())

    def build_page(n):
        return (
            f"<div class=k1><h1>The site</h1><p>{generate_line('about', 300)}</div>"
            f"<div class=k2>{generate_line(('advert', n), 8)}</div>"
            f"<div class=k3><h1>Story {n}</h1><p>{generate_line(n, 60)}<p>Tell a friend</div>"
            f"<div class=k4><h2>Readers say</h2><p>{generate_line(('reader', n), 20)}</div>"
        )

    pages = table(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://site.example/{n}", build_page(n)) for n in range(6)],
    )

    assert collect_sorted_rows(
        extract_main_text(pages), "page_id", "text", "shared_lines"
    ) == [(n, f"Story {n} {generate_line(n, 60)}", 4) for n in range(6)]
