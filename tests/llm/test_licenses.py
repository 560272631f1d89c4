"""Tests for license detection by canonical digest. The copyright holders are fictional."""

import hashlib
import re
import textwrap
from ratingloom.llm import queries
from ratingloom.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    TEXTS,
    known_licenses,
)
from ratingloom.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents, get_query_plan, read_rows

LICENSE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_query_detects_all_notices_without_python_udfs(spark, sample_dir, capsys):
    expected = {
        doc_id: ",".join(
            sorted(
                license_id
                for notice, license_id in LICENSE_NOTICES.items()
                if notice.lower() in text.lower().split("\n")
            )
        )
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    result_df = queries.document_licenses(spark, sample_dir)
    assert dict(result_df.select("doc_id", "licenses").collect()) == expected and any(
        expected.values()
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df, capsys))


def test_license_matching_ignores_only_cosmetic_changes(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    cases = {
        f"The MIT Licence (MIT)\n\nCopyright (c) 2019 A. Nobody\n{mit}": "MIT",
        "\r\n".join(f" * {line}" for line in textwrap.wrap(mit.upper(), 23)): "MIT",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "): "MIT",
        mit.replace("above copyright", "above\ncopyright"): "MIT",
        f"© One\nCopyright Others, 1999\nAll rights reserved.\n{bsd}".replace(
            "HOLDER", "OWNER"
        ): "BSD-3-Clause",
        re.sub(r"(?m)^\d\.", "*", bsd): "BSD-3-Clause",
        TEXTS["Apache-2.0"].replace("http", "https"): "Apache-2.0",
        mit + "The Software shall not be sold.": None,
        mit.replace("free of charge", "for a fee"): None,
        "Licensed under the Apache License, Version 1.1.": None,
        "Not released under the MIT License.": None,
    }
    actual = sorted(scan_licenses(make_documents(spark, cases)).collect())
    assert [row.text_license for row in actual] == list(cases.values())


def test_detects_full_text_of_long_licenses(spark):
    license_ids = "Apache-2.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0-only GPL-3.0-only LGPL-3.0-only MPL-2.0 Unlicense".split()
    texts = {
        license_id: (FULL_TEXTS / f"{license_id}.txt").read_text(encoding="utf-8")
        for license_id in license_ids
    }
    apache = texts["Apache-2.0"]
    cases = {text: license_id for license_id, text in texts.items()} | {
        apache.partition("APPENDIX")[0]: "Apache-2.0",
        apache.replace(
            "[yyyy] [name of copyright owner]", "2019 A. Nobody"
        ): "Apache-2.0",
        texts["GPL-3.0-only"].upper().replace("\n", "\r\n"): "GPL-3.0-only",
        # This modified license term is fictional.
        apache.replace("royalty-free", "paid"): None,
    }
    actual = sorted(scan_licenses(make_documents(spark, cases)).collect())
    assert [row.text_license for row in actual] == list(cases.values())


def test_each_catalog_entry_matches_its_own_license_id(spark):
    catalog = known_licenses(spark).collect()
    actual = sorted(
        scan_licenses(
            make_documents(spark, (entry.text for entry in catalog))
        ).collect()
    )
    assert [row.text_license for row in actual] == [
        entry.license_id for entry in catalog
    ]


def test_empty_table(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
