"""Site extractors on one invented page per site, with values derived from the field
rules, plus reject cases."""

from __future__ import annotations

import pytest
from praxisgrid.operators import sites as S

from . import pages as PG


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        PG.capture(1, "baden", "list", "http://baden.example/index.php?offset=0", PG.BADEN),
        PG.capture(2, "bayern", "list", "https://bayern.example/suchergebnisse.htm?page=1", PG.BAYERN),
        PG.capture(3, "berlin", "detail", "https://berlin.example/detail1.php?id=303&go=0", PG.BERLIN),
        PG.capture(4, "brandenburg", "detail", "https://brandenburg.example/ases.jsf", PG.BRANDENBURG),
        PG.capture(5, "brandenburg", "detail", "https://brandenburg.example/ases.jsf", PG.wrap_partial(PG.BRANDENBURG)),
        PG.capture(6, "bremen", "detail", "https://bremen.example/dpage/505/eva", PG.BREMEN,
                   meta='{"list_type": "Hausärzte"}'),
        PG.capture(7, "hamburg", "detail", "http://hamburg.example/arzt/AID/606/PID/707", PG.HAMBURG),
        # a copy of page 6 (identical row) and a failed fetch
        PG.capture(6, "bremen", "detail", "https://bremen.example/dpage/505/eva", PG.BREMEN,
                   meta='{"list_type": "Hausärzte"}'),
        PG.capture(8, "bremen", "detail", "https://bremen.example/dpage/506/x", None, status=503),
    ]
    cap = PG.captures_df(spark, rows)
    return {r.page_id: r for r in S.one_per_record(S.extract_sites(cap)).collect()}


def test_baden(golden):
    r = golden[1]
    assert (r.full_name, r.first_name, r.last_name) == ("Dr. med. Anna Muster", "Anna", "Muster")
    assert r.lanr == "12345601"
    assert r.specialties == "Innere Medizin, Kardiologie"
    assert (r.location_name, r.address) == ("Praxis Muster", "Testweg 1, 70000 Teststadt, Germany")
    assert r.phone == " 0000 11,  0000 12"
    assert (r.email, r.website) == ("info@example.org", "http://muster.example")
    assert r.gmaps_link == "http://maps.example/?q=1"
    assert r.errors == []


def test_bayern(golden):
    r = golden[2]
    assert (r.full_name, r.first_name, r.last_name) == ("Labor Beispiel GmbH", None, None)
    assert r.remarks == "nach Vereinbarung"
    assert r.specialties == "Labormedizin, Mikrobiologie"
    assert (r.location_name, r.address) == ("Testweg 2 80000 Teststadt", "Testweg 2, 80000 Teststadt, Germany")
    assert (r.phone, r.email, r.website) == ("0000 21", "labor@example.org", "http://a.example")


def test_berlin(golden):
    r = golden[3]
    assert r.site_key == "303"
    assert (r.full_name, r.first_name, r.last_name) == ("Dr. Cem Probe", "Cem", "Probe")
    assert r.specialties == "Chirurgie, Gefäßchirurgie"
    assert (r.location_name, r.address) == ("Praxis Probe", "Testweg 3, 10000 Berlin, Germany")
    assert (r.phone, r.email, r.website) == ("000031, 000032", "probe@example.org", "http://probe.example")


@pytest.mark.parametrize("page_id", [4, 5])
def test_brandenburg_bare_and_partial(golden, page_id):
    r = golden[page_id]
    assert (r.full_name, r.first_name, r.last_name) == ("Dipl.-Med. Dana Test", "Dana", "Test")
    assert r.remarks == "Akupunktur"
    assert r.specialties == "Allgemeinmedizin, DMP Asthma"
    assert (r.location_name, r.address) == ("Praxis Test", "Testweg 4, 04000 Bad, Germany")
    assert r.phone == "0000 41"


def test_bremen(golden):
    r = golden[6]
    assert (r.site_key, r.list_type) == ("505", "Hausärzte")
    assert (r.full_name, r.first_name, r.last_name) == ("Dr. Eva von Muster", "von", "Muster")
    assert r.specialties == "Allgemeinmedizin, Geriatrie"
    assert (r.location_name, r.address) == ("Dr. Eva von Muster", "Testweg 5, 28000 Bremen, Germany")
    assert r.phone == "0000 51, 0000 52"


def test_hamburg(golden):
    r = golden[7]
    assert (r.site_key, r.location_key, r.hbsnr) == ("606", "707", "707")
    assert (r.full_name, r.first_name, r.last_name) == ("Dr. Finn Müster", "Finn", "Müster")
    assert r.remarks == "Schlafmedizin"
    assert r.specialties == "Neurologie, Psychiatrie, Ultraschall"
    assert (r.location_name, r.address) == ("Dr. Finn Müster", "Testweg 620000 Hamburg, Germany")
    assert (r.phone, r.website) == ("0000 61", "http://finn.example")


def test_failed_and_copied_pages(golden):
    assert 8 not in golden
    assert len([p for p in golden if p == 6]) == 1


def test_repaired_readings(spark):
    rows = [
        PG.capture(1, "baden", "list", "http://baden.example/index.php?offset=0", PG.BADEN),
        PG.capture(2, "bayern", "list", "https://bayern.example/suchergebnisse.htm?page=1", PG.BAYERN),
        PG.capture(4, "brandenburg", "detail", "https://brandenburg.example/ases.jsf", PG.BRANDENBURG),
        PG.capture(7, "hamburg", "detail", "http://hamburg.example/arzt/AID/606/PID/707",
                   PG.HAMBURG.replace("<tr><td>Zusatz/Bereich</td><td>Schlafmedizin</td></tr>", "")),
    ]
    cap = PG.captures_df(spark, rows)
    got = {r.page_id: r for r in S.one_per_record(S.extract_sites(cap, repair=True)).collect()}
    assert (got[1].lanr, got[1].phone) == ("012345601", "0000 11, 0000 12")
    assert got[2].website == "http://a.example, http://c.example"
    bayern = S.extract_site(cap, S.repaired(S.BAYERN)).first()
    assert (bayern.is_person, bayern.first_name) == (False, None)
    assert got[4].address == "Testweg 4, 04000 Bad Teststadt, Germany"
    assert (got[7].address, got[7].remarks, got[7].errors) == ("Testweg 6, 20000 Hamburg, Germany", None, [])
    default = {r.page_id: r for r in S.one_per_record(S.extract_sites(cap)).collect()}
    assert default[7].errors == ["no_remarks"]


def test_repaired_person_markers(spark):
    from praxisgrid.functions import text as T
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("Anna Muster-Probe",), ("Klinik Dresden GmbH",), ("Dr. Anna Muster-Probe",)], "name string")
    repaired = S.repaired(S.BAYERN).derive[-1]
    got = [r.p for r in df.select(repaired(F.col)["is_person"].alias("p")).collect()]
    assert got == [True, False, True]
    assert [r.p for r in df.select(T.is_person("name").alias("p")).collect()] == [False, True, True]
