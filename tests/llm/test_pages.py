"""Page rendering on hostile, hidden and tabular markup, made up for the tests."""

from __future__ import annotations

import time

import pytest

from runlytics.llm.html_text import extract_text, visible_text


def test_stray_end_tags_take_linear_time():
    page = "<span>a" * 60_000 + "</b>" * 150_000 + "<p>end"
    start = time.process_time()
    assert visible_text(page).split()[-1] == "end"
    assert time.process_time() - start < 20


@pytest.mark.parametrize(
    "page",
    [
        "<table><tr>" + "<td rowspan=65534>a" * 20_000 + "<tr><td>b" * 60_000,
        "<table><tr><td>" + "long " * 100_000 + "<td>b" + "<tr><td>a<td>b" * 30_000,
        "<table><tr>" + "<td>wide cell" * 1000 + "<tr><td colspan=1000>a<td>b" * 30_000,
    ],
)
def test_hostile_tables_stay_small(page):
    start = time.process_time()
    text = visible_text(page)
    assert text.endswith("b") and len(text) < 60 * len(page)
    assert time.process_time() - start < 20


def test_cells_stand_under_their_columns():
    html = (
        "<table><tr><th rowspan=2>city<th colspan=2>people<th>area<tr><td>women<td>men<td>km2"
        "<tr><td>Ulm<td>64<td>62<td>119<tr><td colspan=x>Bonn<td rowspan=0>170<td>160<td>141</table>"
    )
    assert visible_text(html).split("\n") == [
        "city  people      area",
        "      women  men  km2",
        "Ulm   64     62   119",
        "Bonn  170    160  141",
    ]


def test_rows_look_alike_in_short_and_long_tables():
    start = "<table><tr><td>" + "x" * 400 + "<td>y"
    short, long = (visible_text(start + "<tr><td>a<td>b" * n).split("\n") for n in (10, 5000))
    assert short[0] == "x" * 400 + "  y" and short[1] == "a" + " " * 200 + "b"
    assert long[:11] == short and set(long[11:]) == {short[1]}


def test_what_a_reader_does_not_see_is_left_out():
    assert visible_text("<details>no<summary>More</summary>no<p>no</details><details open>yes</details>") == "More\nyes"
    assert visible_text("<dialog>no</dialog><dialog open>yes</dialog>") == "yes"
    hidden = "<div style='visibility: hidden'>no<p>no<b style='visibility:visible'>yes</b></div>end"
    assert visible_text(hidden) == "yes\n\nend"
    assert visible_text("Pick <select><option>o1<option>o2</select> now") == "Pick o1 o2 now"
    assert visible_text("<ul><li></li></ul>end") == "end"


def test_every_page_has_a_row(spark):
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, "y"), (3, "", None), (None, "b", "z")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert found == sorted([(1, "a"), (1, "a"), (2, ""), (3, ""), (None, "b")], key=str)
    assert extract_text(pages.limit(0)).collect() == []
