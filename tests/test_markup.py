"""KML and GPX files, made up for the test, read in ranges of any size."""

from __future__ import annotations

import io

import pytest
from lakegrid.sources.markup import entries_between

KML = """<?xml version="1.0" encoding="UTF-8"?>
<kml xmlns="http://www.opengis.net/kml/2.2" xmlns:gx="http://www.google.com/kml/ext/2.2"><Document>
<Placemark><name>Café &lt;1&gt;</name><gx:balloonVisibility>1</gx:balloonVisibility><Point><coordinates>0.1,-2.5,7</coordinates></Point></Placemark>
<Placemark id="b"><ExtendedData><Data name="crop"><value>maize &amp; rice</value></Data></ExtendedData><Polygon>
<outerBoundaryIs><LinearRing><coordinates>0,0 4,0 4,4 0,0</coordinates></LinearRing></outerBoundaryIs>
<innerBoundaryIs><LinearRing><coordinates>2,1 3,1 3,2 2,1</coordinates></LinearRing></innerBoundaryIs></Polygon></Placemark>
<Placemark><name>nowhere</name></Placemark></Document></kml>
"""
GPX = """<gpx version="1.1"><wpt lat="1.5" lon="30.25"><name>well</name></wpt><wpt lat="0" lon="-1.5"/>
<trk><name>road</name><extensions><km>3</km></extensions><trkseg><trkpt lat="1" lon="2"/><trkpt lat="3" lon="4"/></trkseg></trk></gpx>"""


@pytest.mark.parametrize("size", [1, 7, 100, 10_000])
@pytest.mark.parametrize("text", [KML, GPX])
def test_ranges_of_any_size_give_every_entry_once(size, text):
    data = text.encode()
    whole = list(entries_between(io.BytesIO(data), 0, len(data)))
    assert len(whole) == 3 and all(data[a:a + len(t)] == t for a, t in whole)
    assert [e for a in range(0, len(data), size) for e in entries_between(io.BytesIO(data), a, min(len(data), a + size))] == whole


def test_a_long_tag_across_reads_is_kept(monkeypatch):
    import io
    from lakegrid.sources import markup
    monkeypatch.setattr(markup, "READ_BYTES", 100)
    text = b"<kml>" + b" " * 90 + b'<Placemark id="' + b"x" * 9000 + b'"><name>a</name></Placemark><Placemark><name>b</name></Placemark></kml>'
    assert [t[-25:] for _, t in markup.entries_between(io.BytesIO(text), 0, len(text))] == [b"<name>a</name></Placemark>"[-25:], b"<name>b</name></Placemark>"[-25:]]
