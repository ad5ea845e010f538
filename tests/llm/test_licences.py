import textwrap

from estrella.llm import licences

NOTICES = {"Licensed under CC BY-NC 4.0.": "cc-by-nc", "Released under the MIT License.": "mit", "All rights reserved.": "reserved",
           "Licensed under the Apache License, Version 2.0.": "apache-2.0",
           "This work is licensed under the GNU General Public License, version 3.": "gpl"}


def test_documents(spark, sf01):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = licences.document_licences(spark, sf01).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        held = {family for line, family in NOTICES.items() if line in texts[r["doc_id"]].split("\n")}
        assert {n["family"] for n in r["notices"] if n["confirmed"]} == held
        for n in r["notices"]:
            assert b"\n" not in texts[r["doc_id"]].encode()[n["start"]:n["stop"]]


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "\n\n", "a"), (4, "x\nCopyright 2020 Ann. Licensed under CC BY-SA 4.0.\ny", "a"),
            (5, "word " * 50_000 + "\nReleased under the MIT License.", "a"), (5, "ñ", "a")]
    table = spark.createDataFrame(rows, "id long, text string, licence string")
    model = licences.fit(["the cat sat", "a line of text", "nothing to see here"] * 50)
    got = sorted((r["id"], r["licence"]) for r in licences.scan_notices(table, model).collect() if r["licence"])
    assert got == [(4, "cc-by-sa"), (5, "mit")]
    assert licences.scan_notices(table.limit(0), licences.fit([])).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


def test_wrapped_notices(spark):
    rows, want = [], {}
    for family, notice in (("mit", MIT), ("bsd", BSD), ("gpl", GPL)):
        for width in (30, 50, 72, 80):
            for mark in ("", "# ", " * "):
                lines = ["Some words on what this file does.", "", *textwrap.wrap(notice, width), "", "import nothing"]
                want[len(rows)] = family
                rows.append((len(rows), "\n".join(mark + line for line in lines)))
    split = BSD.replace("binary forms", "binary\n\nforms").replace("with or", "with\n\nor").replace("permitted", "\n\npermitted")
    rows.append((len(rows), split))  # paragraphs are read apart
    model = licences.fit(["the cat sat", "a line of text", "nothing to see here"] * 50)
    got = {r["id"]: r["licence"] for r in licences.scan_notices(spark.createDataFrame(rows, "id long, text string"), model).collect()}
    assert got.pop(len(rows) - 1) != "bsd"
    assert got == want


# Notices of kindred licences, and sentences that deny one; all made up for the test.
KINDRED = {
    "This library is licensed under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "This program is licensed under the GNU Affero General Public License, version 3.": "agpl",
    "This work is licensed under the GNU General Public License, version 2.": "gpl",
    "Licensed under CC BY 4.0.": "cc-by",
    "Licensed under CC BY-ND 4.0.": "cc-by-nd",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
    "SPDX-License-Identifier: EPL-2.0": "epl-2.0",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
    "Copyright 2021 Acme SA. Licensed under CC BY 4.0.": "cc-by",
}
DENIED = ["This file is not licensed under the GNU General Public License.", "This work is no longer licensed under CC BY 4.0.",
          "SPDX-License-Identifier: Zlib-2.0", "It was never released under the MIT License."]


def test_kindred_and_denied_licences(spark):
    lines = [*KINDRED, *DENIED]
    table = spark.createDataFrame(list(enumerate(lines)), "id long, text string")
    model = licences.fit(["the cat sat", "a line of text", "nothing to see here"] * 50)
    got = {lines[r["id"]]: r for r in licences.scan_notices(table, model).collect()}
    assert {line: got[line]["licence"] for line in KINDRED} == KINDRED
    assert not [line for line in DENIED if any(n["confirmed"] for n in got[line]["notices"])]


def test_every_template_tells_its_own_family_only():
    for family, templates in licences.TEMPLATES.items():
        for template in templates:
            assert licences._told_apart(template, family), template


def test_sample_of_lines_is_bounded_and_counts_copies_once(spark):
    table = spark.range(3000).selectExpr("if(id % 3 = 0, 'copied', concat('line ', id)) text")
    lines = licences.ordinary_lines(table, limit=100)
    assert len(lines) == len(set(lines)) == 100
