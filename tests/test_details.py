"""Parts of detail pages, read from one parsed page.  All markup here is made up for the tests."""

from praxisgrid.functions import details
from praxisgrid.operators import pages as P
from praxisgrid.operators import sites as S

HEAD = '//div[@class="arztsuche-content-kopf-anschrift"]'
ROW = '//div[@class="arztsuche-content-daten"]/table/tr'
NAME = "(//table/tr/td/h2)[1]"
ITEM = '//li[contains(@class, "ases-multiline-text")]/b'
PATHS = {
    "bremen": {
        "h1": '//div[@id="center"]/h1/text()',
        "spec_nodes": '//div[@class="speciality"]/text()',
        "addr": '//div[@id="address"]/div[@class="text"]/text()',
        "add_info": '//div[@id="address"]/div[@class="add-info"]/text()',
        "tel": '//div[@id="telefon"]/span/text()',
    },
    "hamburg": {
        "head": f"{HEAD}/text()",
        "head_link": f"{HEAD}/a/@href",
        "remark_nodes": f'{ROW}[(td/text())[1]="Zusatz/Bereich"]/td/text()',
        "spec_nodes": f'{ROW}[contains((td/text())[1], "Fachgebiet")]/td/text()[count(. | (../../td/text())[1]) != 1]',
    },
    "berlin": {
        "h1": "//table/tr/td/h1/text()",
        "h2": "//table/tr/td/h2/text()",
        "spec_nodes": '//td[@align="left"]/p/b[contains(text(), "Fachgebiete") or contains(text(), "Schwerpunkte")]'
                      "/../following::ul[1]/li/text()",
        "addr": f"{NAME}/following::p[1]/text()",
        "contact": f"{NAME}/following::p[2]/text()",
        "links": f"{NAME}/following::p[2]//a/@href",
    },
    "brandenburg": {
        "js": "//input/@data-leistungsort-json",
        "contact": '//div[@class="ases-leistungsort-kontaktdaten"]/ul/li/text()',
        "agreements": f'{ITEM}[contains(text(), "Zusatzverträge:")]/following-sibling::text()[1]',
        "titles": f'{ITEM}[contains(text(), "Zusatzbezeichnungen")]/following-sibling::text()[1]',
    },
}
PAGES = {
    "bremen": '<div id="center"><h1> A <!-- x -->B&nbsp;</h1><div class="speciality">c<br>d &amp; e</div>'
              '<div id="address"><div class="text">f<br>\r\ng</div><div class="add-info">h</div></div>'
              '<div id="telefon"><span>1</span><span></span><span>2',
    "hamburg": '<div class="arztsuche-content-kopf-anschrift">A<br>b<a>no link</a><a href="http://x?a=1&amp;b=2">c</a></div>'
               '<div class="arztsuche-content-daten"><table><tr><td>Fachgebiet<td>x<br>y</tr><tr><td><br>Fachgebiete<td> z</tr>'
               "<tr><td>Zusatz/Bereich<td>r</tr><tr><td></table></div>",
    "berlin": '<table><tr><td align="left"><h1>A</h1><p><b>Fachgebiete:</b><p><b>Schwerpunkte</b><ul><li>x<li>y<ul><li>z</ul></ul>'
              '<p><b>Sprachen</b><ul><li>no</ul><p><b>Schwerpunkte</b></p><ul><li> </ul><h2>P<p>not after</p></h2>'
              '<p>street<br>town<p>Nummer: 1 <i><a href="mailto:a@b.example">m</a></i><a href="">n</a>',
    "brandenburg": '<input data-leistungsort-json="{&quot;name&quot;:&#10;1}"><div class="ases-leistungsort-kontaktdaten"><ul><li>a<li>b</ul></div>'
                   '<ul><li class="x ases-multiline-text"><b>Zusatzverträge:</b><b>Zusatzverträge: 2</b><i>i</i> p<br>q<b>Zusatzbezeichnungen</b>r',
}


def test_parts_of_detail_pages_equal_the_xpath_ones(spark):
    for site, paths in PATHS.items():
        parts = getattr(details, site.upper())
        df = spark.createDataFrame([(PAGES[site],), ("",), ("no such part <p>",)], "html string")
        found = df.select(P.page_values("html", parts).alias("v")).select("v.*").collect()
        doc = df.select(P.xhtml("html").alias("doc"))
        assert list(paths) == list(parts)
        assert found == doc.select(*[P.texts("doc", path).alias(name) for name, path in paths.items()]).collect()
        assert all(found[0])


def test_detail_pages_are_not_parsed_once_per_field(spark):
    captures = spark.createDataFrame([], "page_id long, site string, kind string, url string, meta string, status int, "
                                         "fetched_at timestamp_ntz, html string")
    for spec in S.SITES.values():
        plan = S.extract_site(captures, spec)._jdf.queryExecution().analyzed().toString()
        assert "xpath" not in plan
