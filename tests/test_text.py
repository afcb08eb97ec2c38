"""Text normalisers against hand-made expectations."""

from __future__ import annotations

from pyspark.sql import functions as F

from caseclock.functions.text import anchor_key, fold, title_case, unit_key
from caseclock.operators.labels import group_family, with_municipality_label

def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return {r.v: r.out for r in df.select("v", fn(F.col("v")).alias("out")).collect()}


def test_title_case_examples(spark):
    got = _apply(spark, ["USO DE AGUA/SUELO-RURAL", "DE LA RED", "ENLACE (FLORA)", "  ", None], title_case)
    assert got["USO DE AGUA/SUELO-RURAL"] == "Uso de Agua/Suelo-Rural"
    assert got["DE LA RED"] == "De la Red"
    assert got["ENLACE (FLORA)"] == "Enlace (flora)"
    assert got["  "] is None and got[None] is None


# Made-up spellings with the texts that readers and rule tables should see.
SPELLINGS = [
    # raw, title case, folded, unit key
    ("CONTROL Y VIGILANCIA", "Control y Vigilancia", "control y vigilancia", "control y vigilancia"),
    ("  de la RED  ", "De la Red", "de la red", "de la red"),
    ("Gestión – Agua", None, "gestion - agua", "gestion agua"),
    ("UNIDAD\u00a0AIRE", None, "unidad aire", "unidad aire"),
    ("Flora (rural) N.2", None, "flora (rural) n.2", "flora rural n 2"),
    ("ÑANDÚ", "Ñandú", "nandu", "nandu"),
    ("nan", None, "", ""), ("None", None, "", ""), ("", None, "", ""), (None, None, "", ""),
]


def test_spellings(spark):
    raw = [r[0] for r in SPELLINGS]
    title, folded, key = (_apply(spark, raw, fn) for fn in (title_case, fold, unit_key))
    for text, as_title, as_fold, as_key in SPELLINGS:
        assert (folded[text], key[text]) == (as_fold, as_key), text
        assert as_title is None or title[text] == as_title, text


def test_anchor_key_keeps_inner_spaces_and_no_break_space(spark):
    got = _apply(spark, [" Auto de Inicio ", "ACTUACIÓN JURÍDICA", "AUTO DE INICIO ", None, "auto  de inicio"],
                 anchor_key)
    assert got[" Auto de Inicio "] == "AUTO DE INICIO"
    assert got["ACTUACIÓN JURÍDICA"] == "ACTUACION JURIDICA"
    assert got["AUTO DE INICIO "] == "AUTO DE INICIO "
    assert got[None] == ""
    assert got["auto  de inicio"] == "AUTO  DE INICIO"


def test_group_family_examples(spark):
    got = _apply(spark, ["2024 - VERTIMIENTOS", "N/A", "sin_grupo", "2023–AGUAS", None, "Ninguno"], group_family)
    assert got == {"2024 - VERTIMIENTOS": "Vertimientos", "N/A": "Sin grupo", "sin_grupo": "Sin grupo",
                   "2023–AGUAS": "aguas", None: "Sin grupo", "Ninguno": "Sin grupo"}


def test_municipality_labels(spark):
    spellings = spark.createDataFrame([("Penalisa", "Peñalisa"), ("La Estrella", "La Estrella")],
                                      "label_text string, display_label string")
    # Made-up municipality spellings in the raw extract's styles.
    raw = ["M01 - VALDELORA", "PENALISA", "- . -", "M7:", None, "  ", "fuera del area metropolitana",
           "M03 -  PENALISA ", "m12: la estrella"]
    df = spark.createDataFrame([(v,) for v in raw], "municipio string")
    got = {r.municipio: r.label for r in with_municipality_label(df, "municipio", spellings).collect()}
    assert got["M01 - VALDELORA"] == "Valdelora"
    assert got["PENALISA"] == "Peñalisa" and got["M03 -  PENALISA "] == "Peñalisa"
    assert got["- . -"] == got["M7:"] == got[None] == got["  "] == "Sin municipio"
    assert got["fuera del area metropolitana"] == "Fuera del Área Metropolitana"
    assert got["m12: la estrella"] == "La Estrella"
