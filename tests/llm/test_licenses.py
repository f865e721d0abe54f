import math

import pytest

from riskloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from riskloom.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.support import LONG_TEXT

MIT = (
    "Copyright (c) 2020 Made-up Ltd. All rights reserved.\n\n"
    + dict(TEMPLATES[::-1])["MIT"]
)
GPL_HEADER = """/*
 * Copyright (C) 2011 A made-up author
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() {}
"""


@pytest.mark.parametrize(
    "text, expected",
    [
        (MIT, "MIT"),
        (GPL_HEADER, "GPL-2.0"),
        (
            GPL_HEADER.replace("version 2", "version 3").replace("GNU", "GNU Affero"),
            "AGPL-3.0",
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("Some words on other things. Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Released under the MIT License.", "MIT"),
        ("Released under GPLv3", "GPL-3.0"),
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("Copyright 2020 Made-up Ltd. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("I lost my driving licence in version 2 of the story.", None),
        ("This work is licensed under the", None),
        ("Ask for permission first.", None),
    ],
)
def test_detects_license_notices(text, expected):
    match = LicenseMatcher().match(text)
    assert (match and match.license) == expected


def test_each_template_matches_its_own_license():
    matcher = LicenseMatcher()
    assert all(matcher.match(template).license == name for name, template in TEMPLATES)


def test_similarity_matches_brute_force_max_cosine():
    matcher = LicenseMatcher()
    notice = "Made-up tool, licensed under the Mozilla Public License 2.0"
    notice_vector = matcher.vector(notice)
    cosines = [
        sum(weight * notice_vector.get(term, 0) for term, weight in vector.items())
        / (math.hypot(*vector.values()) * math.hypot(*notice_vector.values()))
        for vector in (matcher.vector(template) for _, template in TEMPLATES)
    ]
    assert matcher.match(notice).similarity == pytest.approx(max(cosines))


def test_files_inherit_from_nearest_license_file(table):
    apache_notice = "Licensed under the Apache License, Version 2.0."
    cases = [
        ("repo/LICENSE", MIT, "MIT", "license_file", None),
        ("repo/a/b/deep.py", None, "MIT", "inherited", "/repo/"),
        ("/repo//license.py", "", "MIT", "inherited", "/repo/"),
        ("repo/own.c", f"{LONG_TEXT}\n\n{GPL_HEADER}", "GPL-2.0", "notice", None),
        (
            "repo/dual/LICENSE-APACHE-2.0.txt",
            apache_notice,
            "Apache-2.0",
            "license_file",
            None,
        ),
        ("repo/dual/LICENSE-MIT", MIT, "MIT", "license_file", None),
        ("repo/dual/src/x.rs", "fn x", "Apache-2.0 OR MIT", "inherited", "/repo/dual/"),
        ("repo/dual2/x.rs", "fn x", "MIT", "inherited", "/repo/"),
        ("repo/vendor/COPYING", "Ask us.", "NOASSERTION", "license_file", None),
        ("repo/vendor/x.c", "int x;", "NOASSERTION", "inherited", "/repo/vendor/"),
        ("other/x.c", "int x;", None, "none", None),
        ("other/x.c", "int x;", None, "none", None),
        (None, apache_notice, "Apache-2.0", "notice", None),
        (None, None, None, "none", None),
    ]
    schema = "doc_id long, path string, text string, license string, directory string"
    files_df = table(
        schema, [(None, path, text, "extra", "extra") for path, text, *_ in cases]
    )
    result_df = scan_licenses(files_df).select(
        "path", "license", "origin", "inherited_from"
    )
    expected = [(path, *outcome) for path, _, *outcome in cases]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
    assert scan_licenses(files_df.limit(0)).isEmpty()


def test_root_license_applies_to_nested_files(table):
    files_df = table(
        "doc_id long, path string, text string", [(1, "LICENSE", MIT), (2, "a/b", "x")]
    )
    assert scan_licenses(files_df).filter("doc_id = 2").first().inherited_from == "/"


def test_detects_notices_in_every_slice_of_large_batch(table):
    rows = [
        (n, f"{n}.txt", f"{LONG_TEXT}\nReleased under the MIT License.")
        for n in range(12)
    ]
    files_df = table("doc_id long, path string, text string", rows).coalesce(1)
    assert [row.license for row in scan_licenses(files_df).collect()] == ["MIT"] * 12
