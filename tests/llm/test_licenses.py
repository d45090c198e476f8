import re

import pytest

from leadmill.llm.license_notices import notices
from leadmill.llm.licenses import built_in_notices, fit_license_model
from tests.llm.samples import collect_ordered_by_doc_id, numbered, table
from tests.samples import collect_sorted_tuples

HELD_OUT_EXAMPLES = {
    "Our little tool is distributed under the MIT License, see the repository.": "mit",
    "# Copyright 2021 Someone. Licensed under the Apache\n# license, version 2.0; no warranty.": "apache",
    "The program may be shared and is released under the GNU General Public License, version 3 or later.": "gpl",
    "This library is licensed under the GNU Lesser General Public License v2.1.": "lgpl",
    "The server is released under the GNU Affero General Public License, version 3.": "agpl",
    "Photos on this site are licensed under CC BY-NC 4.0 unless noted.": "cc-by-nc",
    "Text is released under CC BY-SA 4.0; additional terms may apply.": "cc-by-sa",
    "The dataset is licensed under CC BY 4.0 by its makers.": "cc-by",
    "// SPDX-License-Identifier: BSD-3-Clause (see top level)": "bsd",
    "© 2024 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "A fishing license is required on the lake.": "unknown",
    "The general public was released from the hall under guard.": "unknown",
    "Researchers at MIT released a study of Apache history.": "unknown",
    "This font is licensed under the Zebra Font License.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(built_in_notices(spark))


def test_classifies_held_out_examples(spark, model):
    assert not HELD_OUT_EXAMPLES.keys() & {text for _, text in notices()}
    assert collect_ordered_by_doc_id(
        model.scan(numbered(spark, HELD_OUT_EXAMPLES)), "license"
    ) == list(HELD_OUT_EXAMPLES.values())


def test_prediction_without_template_match_yields_unknown_license(spark, model):
    docs_df = numbered(spark, ["The CC BY-NC-SA badge looks nice"])
    ((license_name, (notice,)),) = collect_ordered_by_doc_id(
        model.scan(docs_df), "license", "notices"
    )
    assert (license_name, notice.family, notice.confirmed) == (
        "unknown",
        "cc-by-nc",
        False,
    )


def test_scans_all_paragraphs_of_edge_case_rows(spark, model):
    long_text = (
        "Plain words here.\n" * 20_000
        + "Released under the MIT License.\n\nAll rights reserved."
    )
    docs_df = table(
        spark, [(1, None), (1, None), (None, ""), (2, long_text)]
    ).selectExpr("*", "0 AS license", "0 AS notices")
    result_df = model.scan(docs_df).selectExpr(
        "doc_id", "license = 'unknown'", "notices.paragraph", "notices.family"
    )
    assert collect_sorted_tuples(result_df) == [
        (None, True, [], []),
        *[(1, True, [], [])] * 2,
        (2, False, [20_000, 20_002], ["mit", "proprietary"]),
    ]
    assert model.scan(table(spark, [])).count() == 0


def test_scan_plan_has_no_shuffle_or_python_udfs(spark, model, data_dir, capsys):
    model.scan(
        spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    ).explain()
    assert not re.search("Exchange|Join|Python|Arrow|Pandas", capsys.readouterr().out)


def test_rejects_training_data_without_unknown_class(spark):
    with pytest.raises(ValueError, match="unknown"):
        fit_license_model(built_in_notices(spark).where("family = 'mit'"))
