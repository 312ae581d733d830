"""Small invented directory pages for the tests (made up to fit each site's layout; no
real people, places or numbers) and a helper that turns them into capture rows."""

from __future__ import annotations

import datetime as dt

from praxisgrid.sources.tables import CAPTURES

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)

BADEN = """<ul><li class="resultrow odd"><dl>
<dd class="name"><dl><dt>Dr. med.<br>Anna Muster</dt></dl></dd>
<dd><dl class="bulletlist"><dd>Innere Medizin</dd><dd>Kardiologie</dd></dl></dd>
<dd class="adresse"><p>Praxis Muster<br>Testweg 1<br>70000 Teststadt</p>
<dl><dd>Telefon: 0000 11<br>Telefax: 0000 12</dd><dd><a>ILF.YRD4SWY@FO3G</a><a>http://muster.example</a></dd></dl></dd>
<dd class="detaildaten"><div class="column"><dl><dd>LANR: 012345601</dd></dl>
<div><button class="kv-button" onclick="window.open('http://maps.example/?q=1&amp;output=embed')">Karte</button></div></div></dd>
</dl></li></ul><button class="next-button inaktiv">weiter</button>"""

BAYERN = """<div class="suchergebnisse_liste"><div class="suchergebnisse_praxis_tabelle">
<table><tr><td class="name_zelle">
<table class="name_tabelle"><tr><td class="titel_name_zelle"><a>Labor Beispiel GmbH</a></td></tr><tr><td class="fachgebiet_zelle"> Labormedizin </td></tr></table>
<table class="name_tabelle"><tr><td>nach  Vereinbarung</td><td> </td></tr></table>
</td><td class="suchergebnisse_zusatzinfo_zweite_spalte"><span class="zusatzinfo_text">Mikrobiologie</span></td></tr></table>
<table class="adresse_tabelle"><tr><td>Haus B<br>Testweg 2<br>80000 Teststadt</td></tr></table>
<table class="tel_tabelle"><tr><td class="tel_td">Tel.</td><td>0000 21</td></tr><tr><td><a>labor@example.org</a><a>http://a.example;http://b.example</a><a>http://c.example</a></td></tr></table>
</div></div><input class="BUTTON FORWARD">"""

BERLIN = """<table><tr><td align="left"><h1>Dr. Cem Probe</h1>
<p><b>Fachgebiete:</b></p><ul><li>Chirurgie</li></ul>
<p><b>Sprachen:</b></p><ul><li>Englisch</li></ul>
<p><b>Schwerpunkte:</b></p><ul><li>Gefäßchirurgie</li></ul>
<h2>Praxis Probe</h2><p>Testweg 3<br>10000 Berlin</p>
<p>Telefon-Nummer: 0000 31<br>Fax-Nummer: 0000 32<br>E-Mail: <a href="mailto:probe@example.org">Mail</a><br><a href="http://probe.example">Web</a></p>
</td></tr></table>"""

BRANDENBURG = """<div><input data-leistungsort-json='{"name":"Dipl.-Med.  Dana Test","telefon":"0000 41","fachgebiet":"Allgemeinmedizin"}'>
<ul><li class="ases-multiline-text"> <b>Zusatzverträge:</b> DMP Asthma</li><li class="ases-multiline-text"> <b>Zusatzbezeichnungen:</b> Akupunktur</li></ul>
<div class="ases-leistungsort-kontaktdaten"><ul><li>Kontakt</li><li>Praxis Test</li><li>Testweg 4</li><li>04000 Bad Teststadt</li></ul></div></div>"""

BREMEN = """<div id="center"><h1> Dr.  Eva von Muster </h1>
<div class="speciality">Allgemeinmedizin<br>Geriatrie</div>
<div id="address"><div class="text">Testweg 5<br>28000 Bremen<br>Mitte</div></div>
<div id="telefon"><span>0000 51</span><span>0000 52</span></div></div>"""

HAMBURG = """<div class="arztsuche-content-kopf-anschrift">Dr. Finn Müster<br>Testweg 6<br>20000 Hamburg<br>Tel. 0000 61<br>Internet: <a href="http://finn.example">Web</a></div>
<div class="arztsuche-content-daten"><table>
<tr><td>Fachgebiet</td><td>Neurologie<br>Psychiatrie</td></tr>
<tr><td>Zusatz/Bereich</td><td>Schlafmedizin</td></tr>
<tr><td>Genehmigte Leistungen</td><td>Ultraschall</td></tr>
</table></div>"""


def wrap_partial(html: str) -> str:
    return (
        "<?xml version='1.0' encoding='UTF-8'?><partial-response><changes><update id=\"list\"><![CDATA["
        + html
        + "]]></update></changes></partial-response>"
    )


def capture(page_id, site, kind, url, html, status=200, meta=None, method="GET", body=None, minutes=0, late_s=0):
    fetched = T0 + dt.timedelta(minutes=minutes)
    return (
        page_id, site, kind, method, url, body, meta, 1, status, "text/html; charset=utf-8",
        fetched, fetched + dt.timedelta(seconds=late_s), html,
    )


def captures_df(spark, rows):
    return spark.createDataFrame(rows, CAPTURES)
