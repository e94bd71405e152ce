"""Licence statements in wordings that the templates do not have.  All texts are made up."""

from distrilake.llm.license_scan import document_licenses

ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or\nwithout fee is hereby granted,"
    " provided that the above copyright notice and this\npermission notice appear in all copies."
)
MIT = (
    "Permission is hereby granted,\nfree of charge, to any\nperson obtaining a copy\nof this software and\nassociated documentation\nfiles (the \"Software\"),\n"
    "to deal in the Software\nwithout restriction,\nincluding without\nlimitation the rights to\nuse it."
)
STATED = {
    MIT: ["mit"],
    ISC: ["isc"],
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero General Public License as published\n# by the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.": ["agpl"],
    "Copyright 2020 A. Writer\nThis module is made available under the Eclipse Public License 2.0": ["eclipse"],
    "The author releases this tool under the MIT License.": ["mit"],
    "a line of prose without an end\nReleased under the MIT License.\nmore prose": ["mit"],
    "Source code in this repository is licensed under the BSD 3-Clause License.": ["bsd"],
    "Text of this page is published under the Creative Commons Attribution 4.0 International License.": ["creative-commons"],
    "The code is licensed under the Apache License 2.0.\n\nThe manual is licensed under the CC BY-SA 4.0 license.": ["apache", "creative-commons"],
    "These files are distributed under the GNU Lesser General Public License, version 2.1.": ["lgpl"],
}
NOT_STATED = [
    "This book is not licensed under the MIT License.",
    "This book is not\nlicensed under the MIT License.",
    "The package is no longer released under the Apache License 2.0.",
    "The GNU General Public License was first published in 1989.",
    "Students compared the MIT License with the Apache License.",
    "He lost his driving license and a permission slip.",
    "The restaurant was licensed under the rules of the city.",
    "Permission to enter is granted to any person with a copy of the letter.",
    "All rights reserved. No copyright claims are accepted.",
    "The domain was open to the public, and the museum released new maps.",
]


def test_precision_and_recall_on_new_wordings(spark):
    cases = [*STATED.items(), *[(t, []) for t in NOT_STATED]]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(cases)], "doc_id long, text string, families string")
    found = {r.doc_id: r.families for r in document_licenses(docs).collect()}
    wrong = {cases[i][0]: families for i, families in found.items() if families != cases[i][1]}
    assert not wrong


def test_odd_rows(spark):
    line = "Released under the MIT License."
    rows = [(1, line), (1, line), (None, line), (None, None), (2, None), (3, ""), (4, "word " * 200_000 + "\n" + line)]
    found = sorted(((r.doc_id or 0, r.families) for r in document_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=repr)
    assert found == [(0, ["mit"]), (0, ["mit"]), (1, ["mit"]), (1, ["mit"]), (2, []), (3, []), (4, ["mit"])]
    assert document_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
