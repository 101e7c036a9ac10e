"""License notices in texts against plain containment over all positions."""

from __future__ import annotations

import random

from lakegrid.llm.license_notices import TEXTS
from lakegrid.llm.license_scan import NOTICES, Notices, bands_needed, find_licenses

FILLER = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def filler(rnd, n):
    return " ".join(rnd.choice(FILLER) for _ in range(n))


def test_every_notice_is_found_anywhere():
    rnd, known = random.Random(2), Notices(NOTICES)
    for name, notice in NOTICES:
        for before in (0, 1, 7, 40, 333):
            text = f"{filler(rnd, before)}\n{notice.upper()}. {filler(rnd, before)}"
            found = [text[a:b].lower() for n, a, b in known.search(["", text, "x"])[1] if n == name]
            assert len(found) == 1
            assert found[0] == notice.lower().rstrip(".\")") or found[0] in notice.lower()


def test_changed_notices():
    rnd, known = random.Random(3), Notices(NOTICES)
    words = dict(NOTICES[::-1])["MIT"].split()  # the shortest wording
    long = next(t for n, t in NOTICES if t.startswith("Permission")).split()
    one = [*long[:20], "CHANGED", *long[21:]]
    half = long[:len(long) // 2]
    texts = [filler(rnd, 50) + " " + " ".join(x) + " " + filler(rnd, 50) for x in (one, half, words[:4])]
    assert [[n for n, _, _ in x] for x in known.search(texts)] == [["MIT"], [], []]


def test_related_licenses_keep_their_names():
    header = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    cases = {"GPL-2.0": ("program", ";", "General Public License", ";", "2"),
             "GPL-3.0": ("program", ":", "General Public License", ",", "3"),
             "LGPL-2.1": ("library", ";", "Lesser General Public License", ";", "2.1"),
             "LGPL-3.0": ("program", ":", "Lesser General Public License", ",", "3"),
             "AGPL-3.0": ("program", ":", "Affero General Public License", ",", "3")}
    known = Notices(NOTICES)
    headers = {name: header.format(*parts) for name, parts in cases.items()}
    for name, text in headers.items():
        assert known.search([f"alpha {text} beta"]) == [[(name, 6, 5 + len(text))]]
        for other, second in headers.items():
            assert [n for n, _, _ in known.search([f"{text} alpha\n{second}"])[0]] == [name, other]
    assert [n for n, _, _ in known.search(["It is licensed under the GNU General Public License, version 2."])[0]] == ["GPL-2.0"]


def test_common_licenses_are_known():
    cases = {
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\nIf a copy of the MPL was "
                   "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "CC-BY-SA-4.0": "It is under the Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-NC-ND-3.0": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License",
        "EPL-2.0": "This program is made available under the terms of the Eclipse Public License 2.0 which is available here",
        "Unlicense": "Released under the Unlicense.",
        "MIT-0": "// SPDX-License-Identifier: MIT-0",
        "LGPL-2.1": "# SPDX-License-Identifier: LGPL-2.1-or-later",
        "LicenseRef-All-Rights-Reserved": "(c) 2020 Alpha. All rights reserved.",
    }
    assert [[n for n, _, _ in x] for x in Notices(NOTICES).search(list(cases.values()))] == [[name] for name in cases]


def test_license_texts_have_one_name():
    known = Notices(NOTICES)
    for name, text in TEXTS:
        assert {n for n, _, _ in known.search([text])[0]} == {name}
    names = dict(TEXTS)
    changed = names["BSD-3-Clause"].replace("the copyright holder nor", "Alpha Beta Inc. nor")
    assert {n for n, _, _ in known.search([changed])[0]} == {"BSD-3-Clause"}


def test_short_notices_match_whole():
    known = Notices([("A", "all rights reserved"), ("B", "Beta")])
    assert known.search(["All rights", "reserved. ALL RIGHTS RESERVED!", "rights reserved", "beta", ""]) == [
        [], [("A", 10, 29)], [], [("B", 0, 4)], []]


def test_rearranged_notice():
    words = next(t for n, t in NOTICES if t.startswith("Permission")).split()
    text = " ".join(words[30:] + words[:30])
    assert [n for n, _, _ in Notices(NOTICES).search([text])[0]] == ["MIT"]


def test_rows(spark):
    text = "İé. Released under the MIT license"
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, text, 1), (3, text, 1), (None, "Released under the", 1),
                                  (5, "MIT License", 1), (6, "word " * 300_000 + text, 1), (7, f"{text}! {text}", 1)],
                                 "doc_id long, text string, licenses int")
    got = sorted(((r.doc_id, [(s.name, s.end - s.start) for s in r.licenses]) for r in find_licenses(docs).collect()), key=str)
    one = ("MIT", 30)
    assert got == sorted([(1, []), (2, []), (3, [one]), (3, [one]), (None, []), (5, []), (6, [one]), (7, [one, one])], key=str)
    assert find_licenses(docs.limit(0)).count() == 0


def test_more_bands_for_longer_windows():
    assert bands_needed(0) == 1
    assert bands_needed(1) <= bands_needed(16) <= 40
