"""Values of record blocks, read while a page is cut.  All markup here is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from praxisgrid.functions import markup as M
from praxisgrid.operators import pages as P
from praxisgrid.operators import sites as S

BLOCK = M.Block("li", "class", "row", contains=True)


def test_texts_keep_page_order_when_elements_are_nested():
    page = '<ul><li class="row a"><dl class="x"><dd>1<dl class="x"><dd>2</dl>3<dd>4</dl></ul>'
    pick = M.Pick((M.Step("dl", "x"), M.Step("dd")))
    assert M.block_values(page, BLOCK, {"v": pick}) == [{"v": ["1", "2", "3", "4"]}]


def test_values_equal_the_xpath_ones(spark):
    pages = [
        '<ul><li class=row><table><tr><td class="k">a<td>b &amp; c<br>d</table><li class="row"><td>loose',
        '<UL><LI CLASS="row"><table><tr><td>1</td><td>2</td><td class="k">3</td></tr></table></LI></UL><script>a<b</script>',
        '<li class="row"><table><tr><td class="k"> x\r\ny </td><td><!-- c -->z</td></tr>',
    ]
    picks = {
        "all": (M.Pick((M.Step("td"),)), "//td/text()"),
        "second": (M.Pick((M.Step("td", nth=2),), beside=M.Step("td", "k")), '//td[@class="k"]/../td[2]/text()'),
        "part": (M.Pick((M.Step("td", "k", contains=True),)), '//td[contains(@class, "k")]/text()'),
    }
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    fragments = df.select(F.explode(P.record_blocks("html", BLOCK)).alias("xml"))
    expected = fragments.select(*[P.texts("xml", path).alias(name) for name, (_, path) in picks.items()]).collect()
    values = P.split_records(df, BLOCK, picks={name: pick for name, (pick, _) in picks.items()}).select("xml.*").collect()
    assert len(values) == 4 and values == expected


def test_list_records_are_not_parsed_once_per_field(spark):
    captures = spark.createDataFrame([], "page_id long, site string, kind string, url string, meta string, status int, "
                                         "fetched_at timestamp_ntz, html string")
    for spec in (S.BADEN, S.BAYERN):
        plan = S.extract_site(captures, spec)._jdf.queryExecution().analyzed().toString()
        assert "xpath" not in plan


def test_records_of_one_outline_are_parsed_once(monkeypatch):
    def page(names, phone):
        table = f"<table><tr><td class='tel_td'>Tel.</td><td>{phone}</td></tr></table>"
        return "<body>" + "".join(f"<div class='r'><b>{n} &amp; Co</b>{table}</div>" for n in names) + "</body>"

    block = M.Block("div", "class", "r")
    picks = {"name": M.Pick((M.Step("b"),)), "tel": M.Pick((M.Step("td", nth=2),), beside=M.Step("td", "tel_td"))}
    reader = M.BlockReader(block, picks)
    assert reader.read(page("ABC", "1")) == [{"name": [f"{n} & Co"], "tel": ["1"]} for n in "ABC"]
    monkeypatch.setattr(M, "_Repair", None)  # any further parsing would fail
    assert reader.read(page("WXYZ", "2")) == [{"name": [f"{n} & Co"], "tel": ["2"]} for n in "WXYZ"]


@pytest.mark.parametrize(
    "page",
    [
        "<li class='r' id='1'>a<li class='r' id='2'>b<p>c<li class='r'>d",
        "<div><li class='r' id='1'>a</b>b<!-- x > y -->c</div></li>d<li class='r'>e",
        "<li class='r'>a<ul><li class='r' id='&auml;'>b</ul>c</li>",
        "<p><li class='r' id=1>a > b</p>c",
        "<table><li class='r'>a<td>b</table>c<script>if (a < b) {}</script><li class='r'>d\r\n",
        "a < b <li class='r'>c",
        "no record",
        "",
    ],
)
def test_outlines_give_the_values_of_full_parsing(page):
    # Damaged markup, made up for this test.
    block = M.Block("li", "class", "r")
    picks = {"text": M.Pick((M.Step("li"),)), "p": M.Pick((M.Step("p"),)), "id": M.Pick((M.Step("li", "r"),), attr="id")}
    reader = M.BlockReader(block, picks)
    for _ in range(2):
        assert reader.read(page) == M._page_values(page, block, picks)


def test_repair_works_out_each_closing_rule_once(monkeypatch):
    page = "<ul><li class='{0}'>{0} &amp; <br>b<li>{0}</ul><!-- {0} > -->"
    fixed = '<doc><ul><li class="{0}">{0} &amp; <br></br>b</li><li>{0}</li></ul><!-- {0} > --></doc>'
    assert M.repair(page.format("x")) == fixed.format("x")
    monkeypatch.setattr(M, "_Repair", None)  # any further parsing would fail
    assert M.repair(page.format("y")) == fixed.format("y")


@pytest.mark.parametrize("page", ["</p>a<p>b<div>c</p></div", "<table><td>a<tr>b<td/>c</table></br>d", "<b><i>a</b>\x01 > b</i>", "<a b=c>d", ""])
def test_repair_by_known_rules_equals_full_parsing(page):
    # Damaged markup, made up for this test.
    assert M.repair(page) == f"<doc>{M._repair_any(page)}</doc>"
