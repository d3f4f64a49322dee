"""Notices are found in any layout, and near misses are told apart."""

from quarry.llm import licences


def test_notices(spark):
    mit = licences.NOTICES["MIT"][-1]
    wrapped = mit.replace("copy of", "copy\nof").replace("including", "\nincluding")
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, f"Intro\n{wrapped}\nrest of the file"),
            (3, "Licensed under CC BY 4.0."), (4, "Licensed under CC BY-NC 4.0."), (5, None), (6, ""),
            (7, "She has a driving licence and a fishing license."), (None, "x " * 20_000 + mit),
            (8, "Licensed under the Apache License, Version 1.1."), (1, "Released under the MIT License.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.licence) for r in licences.find_notices(docs).collect()))
    assert found == [(0, "MIT"), (1, "MIT"), (1, "MIT"), (2, "MIT"), (3, "CC-BY-4.0"), (4, "CC-BY-NC-4.0")]
    assert licences.find_notices(docs.limit(0)).count() == 0


def test_differences():
    scanner = licences.Scanner(licences.NOTICES)
    changed = licences.NOTICES["MIT"][-1].replace("free of charge", "free of any charge").replace("merge, ", "")
    notice, = scanner.scan(f"(c) someone\n{changed}")
    assert (notice["licence"], notice["missing"], notice["extra"]) == ("MIT", ["merge"], ["any"])


def _found(text):
    return [n["licence"] for n in licences.Scanner(licences.NOTICES).scan(text)]


def test_notice_that_starts_lines_before_its_cue():
    gpl = """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    mpl = """
# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    assert _found(f"/* A program.{gpl}\n */") == ["GPL-3.0"]
    assert _found(mpl) == ["MPL-2.0"]
    assert _found("word " * 5000 + gpl + " word" * 300 + mpl + gpl) == ["GPL-3.0", "MPL-2.0", "GPL-3.0"]


def test_every_notice_of_a_line_is_found():
    both = "Licensed under the MIT License. Licensed under the Apache License, Version 2.0."
    assert _found(both) == ["MIT", "Apache-2.0"]
    assert _found(f"{both} {both}") == ["MIT", "Apache-2.0"] * 2


def test_similar_licences_are_told_apart():
    opening = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
    two = opening + """
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    three = two + """
3. Neither the name of the Example Society nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    assert [_found(t) for t in (opening, two, three)] == [["BSD"], ["BSD-2-Clause"], ["BSD-3-Clause"]]
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU\n"
           "{} Public License as published by the Free Software Foundation; either version {} of the "
           "License, or (at your option) any later version.")
    for work, name, version, licence in [
            ("program", "General", "2", "GPL-2.0"), ("library", "General", "3", "GPL-3.0"),
            ("program", "Library General", "2", "LGPL-2.0"), ("library", "Lesser General", "2.1", "LGPL-2.1"),
            ("program", "Lesser General", "3", "LGPL-3.0"), ("program", "Affero General", "3", "AGPL-3.0")]:
        assert _found(gnu.format(work, name, version)) == [licence]
    assert _found("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                  "without fee is hereby granted, provided that the above copyright notice and this permission "
                  "notice appear in all copies.") == ["ISC"]
    assert _found("This work is licensed under a Creative Commons Attribution NonCommercial 4.0 "
                  "International License.") == []


def test_known_notices_find_themselves():
    for licence, texts in licences.NOTICES.items():
        for text in texts:
            assert _found(f"Some words before. {text} Some words after.") == [licence]
