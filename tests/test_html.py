"""Links and rows of pages whose tags need a reader that knows quotes and nesting."""

import datetime as dt
import time

import pytest

from pickwise.functions import html
from pickwise.sources import pages as P
from pickwise.sources.tables import SITE_PAGES

LINK = 'data-link-to="/heroes/x"'


def rows(page):
    return [(r["value"], r["cells"], r["text"], r["closed"]) for r in html.table_rows(page, "data-link-to", 2)]


def test_quoted_attributes_may_hold_tag_ends():
    assert rows(f'<tr title="a>b" {LINK}><td>1</td><td>2</td><td title=\'p>q\'>4.5%</td></tr>') == [("/heroes/x", 3, "4.5%", True)]
    assert html.hrefs('<a title="1 > 0" href="/heroes/a">x</a><a x=5" href=/heroes/b/><A HREF=\'/c\' href=/d>') == ["/heroes/a", "/heroes/b/", "/c"]


def test_nested_tables_have_rows_of_their_own():
    inner = "<table><tr><td>7</td><td>8</td></tr><tr data-link-to=/heroes/in><td>9</td></tr></table>"
    page = f"<table><tr {LINK}><td>{inner}</td><td>n</td><td><i>-1</i>.5{inner}%</td></tr></table>"
    assert rows(page) == [("/heroes/x", 3, "-1.5789%", True)] + [("/heroes/in", 1, None, True)] * 2


def test_text_without_tags_and_cut_pages():
    assert html.hrefs('<!-- <a href=a> --><script>"<a href=b>"</script><title><a href=c></title><style><a href=d></style><a href=e>') == ["e"]
    assert rows(f"<tr {LINK}><td>1<td>2<td>3%") == [("/heroes/x", 3, None, False)]
    assert rows("<tr data-link-to='/heroes/x><td>1</td></tr>") == []
    assert html.hrefs('5 < 6 <a href="a&amp;b&copy=1&nosuch;">') == ["a&b&copy=1&nosuch;"]


@pytest.mark.parametrize("part", ['<a x="', "<", "<a href=", "<!--", "<a b='>", "</", "<table>", "<td =", "<script>", "<tr a"])
def test_time_grows_with_the_length(part):
    start = time.process_time()
    html.hrefs(part * 100_000)
    rows(part * 100_000)
    assert time.process_time() - start < 5


def test_pages_with_quotes_and_nested_tables(spark):
    cells = "<td></td><td>n</td><td title='p>q'>4.5%</td>"
    page = f'<tr title="a>b" {LINK}>{cells}</tr><tr data-link-to=/heroes/y><td><table><tr>{cells}</tr></table></td>{cells}</tr>'
    pages = spark.createDataFrame([(1, 1, "https://x.example/heroes/axe/matchups", dt.datetime(2026, 1, 1), 200, page),
                                   (2, 1, "https://x.example/heroes/bane/matchups", dt.datetime(2026, 1, 1), 200, "")], SITE_PAGES)
    got = {(r.page_id, r.pos): (r.name, r.other, r.adv, r.error) for r in P.page_matchup_rows(pages).collect()}
    assert got == {(1, 0): ("axe", "x", 4.5, None), (1, 1): ("axe", "y", None, "bad_number")}
