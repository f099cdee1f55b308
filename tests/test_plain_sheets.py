"""Check that the fast-path scan of plain rows matches the XML parser. Sheets are synthetic, some deliberately corrupt."""

import random
from datetime import date
from xml.etree import ElementTree

from cropledger.domain import VALUE_COLUMNS
from cropledger.plans.panel import imports
from cropledger.sources import xlsx_cells
from cropledger.sources.workbooks import sheet_or_problem
from tests.support import lay_out
from tests.workbooks import build_xlsx

PLAIN_CELLS = [
    '<c r="A1"><v>1.5E-3</v></c>',
    '<c r="B1" s="3"><v>43952</v></c>',
    '<c r="AB1" s="2" t="n"><v> 7 </v></c>',
    '<c r="C1" t="s"><v>0</v></c>',
    '<c r="C1" t="s"><v>1</v></c>',
    '<c r="D1" t="b"><v>0</v></c>',
    '<c r="E1" t="e"><v>#REF!</v></c>',
    '<c r="F1" t="str"><v>_x0041_</v></c>',
    '<c r="G1" s="3" t="inlineStr"><is><t xml:space="preserve"> _x0042_ "b"</t></is></c>',
    '<c r="H1" s="2"/>',
    '<c r="I1"><v></v></c>',
]
OTHER_CELLS = [
    "<c><v>2</v></c>",
    '<c r="J1"><f>1+1</f></c>',
    '<c r="K1" t="inlineStr"><is><t>é &amp; e\r\n</t></is></c>',
    '<!-- <c r="L1"><v>3</v></c> -->',
    '<c r="M1" t="s"><v>9</v></c>',
    '<c r="N1"><v>4</c>',
]


def test_plain_rows_are_read_without_building_xml_elements(monkeypatch):
    workbook = build_xlsx([["time", None, "yield"], [], [date(2020, 5, 1), 1.5]])
    monkeypatch.delattr(ElementTree, "iterparse")
    assert sheet_or_problem(workbook) == {
        "rows": [(1, [0, 2], ["time", "yield"]), (3, [0, 1], ["2020-05-01", "1.5"])]
    }


def test_fast_path_scan_matches_xml_parser(monkeypatch):
    rng = random.Random(5)
    attributes = [
        *["", ' spans="1:9" ht="12.8"', ' r:own="1"'] * 9,
        ' r="2"',
        ' unbound:a="1"',
        ' xmlns=""',
    ]

    def make_random_row() -> str:
        cells = "".join(rng.choices(PLAIN_CELLS * 9 + OTHER_CELLS, k=rng.randrange(5)))
        return f'<row r="{rng.randrange(50)}"{rng.choice(attributes)}' + (
            f">{cells}</row>" if cells else "/>"
        )

    workbooks = [
        build_xlsx(
            make_random_row() + make_random_row() + make_random_row(),
            texts=["shared", ""],
        )
        for _ in range(1000)
    ]
    scanned_sheets = list(map(sheet_or_problem, workbooks))
    monkeypatch.setattr(xlsx_cells, "_MAX_SCANNED_BYTES", 0)
    assert scanned_sheets == list(map(sheet_or_problem, workbooks))
    assert {sheet.get("problem") for sheet in scanned_sheets} == {None, "damaged"}


def test_import_temporarily_limits_codegen_method_size_for_jit_compilation(
    spark, monkeypatch, tmp_path
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []
    original_materialize = imports.materialize
    monkeypatch.setattr(
        imports,
        "materialize",
        lambda df: observed_limits.append(spark.conf.get(config_key))
        or original_materialize(df),
    )
    folder = lay_out(
        tmp_path,
        {
            "1/corn_2020.xlsx": build_xlsx(
                [["time", VALUE_COLUMNS[0]], ["2020-05", 1.5]]
            )
        },
    )
    assert imports.read_exported_panels(spark, folder).count() == 2
    assert int(observed_limits[-1]) <= 8000 and spark.conf.get(config_key, None) is None
