"""Tests for license detection by canonical digest. Copyright holders and the custom license are fictional."""

import hashlib
import textwrap

from tablewash.llm.license_texts import LICENSE_TEXTS, load_long_license_texts
from tablewash.llm.licenses import read_catalog, scan_licenses
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    as_multiset,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def collect_license_matches(spark, texts, catalog=None):
    matches = scan_licenses(documents(spark, list(enumerate(texts))), catalog)
    return matches.orderBy("doc_id").collect()


def test_matching_ignores_formatting_but_not_wording(spark):
    cases = {
        MIT: "MIT",
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Ada Example\r\n{MIT.lower()}": "MIT",
        textwrap.indent(f"© Example Ltd\n{textwrap.fill(MIT, 33)}", " * "): "MIT",
        MIT.replace("above copyright", "above\ncopyright").replace('"', "“"): "MIT",
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "): "MIT",
        "Copyright 2030 Example\nAll rights reserved.\n" + BSD: "BSD-3-Clause",
        BSD.replace("1. ", "* ").replace("HOLDER OR", "OWNER OR"): "BSD-3-Clause",
        LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
        LICENSE_TEXTS["Apache-2.0"].replace("Version 2.0", "Version 3.0"): None,
        MIT.replace("free of charge", "for a fee"): None,
        MIT + "It shall not be used on Sundays.": None,
        generate_text(1, 20_000) + MIT: None,
    }
    assert [row.license for row in collect_license_matches(spark, cases)] == list(
        cases.values()
    )


def test_long_licenses_match_on_full_text(spark):
    names = "Apache-2.0 GPL-2.0-only GPL-3.0-only LGPL-3.0-only MPL-2.0 CC0-1.0 CC-BY-SA-4.0"
    texts = load_long_license_texts()
    apache = texts["Apache-2.0"]
    cases = {
        **{texts[name]: name for name in names.split()},
        apache.partition("APPENDIX")[0]: "Apache-2.0",
        apache.replace(
            "[yyyy] [name of copyright owner]", "2031 Ada Example"
        ): "Apache-2.0",
        textwrap.indent(
            texts["GPL-3.0-only"].replace("https:", "http:"), "# "
        ): "GPL-3.0-only",
        apache.replace("irrevocable", "revocable"): None,
        apache[: len(apache) // 2]: None,
    }
    assert [row.license for row in collect_license_matches(spark, cases)] == list(
        cases.values()
    )


def test_notices_match_whole_lines_anywhere_in_text(spark):
    cases = {
        generate_text(1, 20_000) + "\nReleased under the MIT License.": ["MIT"],
        "Licensed under CC BY-NC 4.0.\nx\nlicenced under cc-by 4.0": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "// SPDX-License-Identifier: Apache-2.0\nAll rights reserved.": [
            "Apache-2.0",
            ALL_RIGHTS_RESERVED,
        ],
        "This is not released under the MIT License.": [],
    }
    assert [row.notices for row in collect_license_matches(spark, cases)] == list(
        cases.values()
    )


def test_directory_catalog_uses_first_name_for_duplicate_texts(spark, tmp_path):
    files = {
        "House-2.txt": "Do as you like.",
        "House-1": "DO AS\nYOU LIKE",
        "blank": "?",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    matches = collect_license_matches(
        spark, ["do as you like", MIT, ""], read_catalog(spark, str(tmp_path))
    )
    assert [row.license for row in matches] == ["House-1", None, None]


def test_returns_one_row_per_edge_case_document_without_python_udfs(spark):
    result = scan_licenses(with_conflicting_columns(documents(spark, edge_case_rows())))
    rows = result.collect()
    assert as_multiset((r.doc_id, r.license, *r.notices) for r in rows) == as_multiset(
        (key, None) for key, *_ in edge_case_rows()
    )
    blank_text_digests = {row.digest for row in rows if row.doc_id in (-5, -2, 1)}
    assert blank_text_digests == {hashlib.sha256().hexdigest()}
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert collect_license_matches(spark, []) == []
