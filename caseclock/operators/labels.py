"""Display labels: Spanish title case, municipality and group-family labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseclock.config import NO_GROUP, NO_GROUPING, NO_MUNICIPALITY, NO_UNIT, OUT_OF_AREA
from caseclock.functions.text import clean_text, simple_fold, strip_ws, title_case
from caseclock.operators.groups import bounded_broadcast

_U = "(?U)"


# Label vocabularies (task names, units, processes) up to this many distinct values
# are title-cased once and broadcast back to the rows.
MAX_BROADCAST_LABELS = 1_000_000


def with_titles(df: DataFrame, columns: dict[str, str], vocabulary: Column | None = None,
                source: DataFrame | None = None) -> DataFrame:
    """Add title-cased copies of text columns ({output: source column}).

    Title case runs once per distinct value -- a vocabulary far smaller than
    the rows -- and the results are joined back through one size-checked
    broadcast table. ``source``/``vocabulary`` may name a cheaper place to read
    the distinct values from (e.g. the raw columns the sources were copied from).
    """
    base = source if source is not None else df
    vocab = vocabulary if vocabulary is not None else F.array(*[F.col(src) for src in columns.values()])
    values = base.select(F.explode(vocab).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    table = bounded_broadcast(values.select("__v", title_case(F.col("__v")).alias("__t")), MAX_BROADCAST_LABELS)
    out = df
    for name, src in columns.items():
        lookup = table.select(F.col("__v").alias(f"__v_{name}"), F.col("__t").alias(name))
        out = out.join(lookup, F.col(src) == F.col(f"__v_{name}"), "left").drop(f"__v_{name}")
    return out


def display_labels(staged: DataFrame) -> DataFrame:
    """Title-cased task name, grouping, unit, process and task status labels, row for row."""
    rows = staged.select("tramite_id", "tarea_orden", "tarea_nombre", "agrupacion_sgc", "estado_sgc",
                         "proceso", "estado_tarea")
    titled = with_titles(rows, {"nombre_lbl": "tarea_nombre", "__agr": "agrupacion_sgc", "__sgc": "estado_sgc",
                                "proceso_lbl": "proceso", "estado_lbl": "estado_tarea"})
    return titled.select(
        "tramite_id", "tarea_orden", "tarea_nombre", "nombre_lbl",
        F.coalesce(F.col("__agr"), F.lit(NO_GROUPING)).alias("agr_lbl"),
        F.coalesce(F.col("__sgc"), F.lit(NO_UNIT)).alias("sgc_lbl"),
        "proceso_lbl", "estado_lbl")


def _municipality_pre(c: Column) -> tuple[Column, Column]:
    """(label decided before spelling lookup or NULL, title to look up)."""
    s = clean_text(c)
    body = strip_ws(F.regexp_replace(s, _U + r"^[Mm][0-9]+\s*[-–—:]\s*", ""))
    folded = simple_fold(body)
    decided = (F.when(s.isNull(), F.lit(NO_MUNICIPALITY))
               .when(body == "", F.lit(NO_MUNICIPALITY))
               .when((F.instr(folded, "fuera") > 0) & (F.instr(folded, "metropolitana") > 0), F.lit(OUT_OF_AREA))
               .when(F.replace(folded, F.lit(" "), F.lit("")).isin("-", ".", "-.", "-.-"), F.lit(NO_MUNICIPALITY)))
    return decided, title_case(body)


def spelling_lookup(spellings: DataFrame) -> DataFrame:
    """Folded label text -> display spelling (first label_text if two fold alike)."""
    return (spellings.select(simple_fold(F.col("label_text")).alias("__sp_key"),
                             F.struct("label_text", "display_label").alias("r"))
            .groupBy("__sp_key").agg(F.min("r").alias("r"))
            .select("__sp_key", F.col("r.display_label").alias("__sp_label")))


def with_municipality_label(df: DataFrame, col: str, spellings: DataFrame, out: str = "label") -> DataFrame:
    """Add the clean municipality label of ``col``.

    Code prefixes ('M01 - ', 'M7:') are removed, placeholders and blanks give
    'Sin municipio', out-of-area texts one fixed label, the rest is title-cased
    and replaced by its display spelling when the folded texts match.
    """
    decided, title = _municipality_pre(F.col(col))
    tmp = df.withColumns({"__decided": decided, "__title": title})
    tmp = tmp.withColumn("__fold", simple_fold(F.col("__title")))
    tmp = tmp.join(spelling_lookup(spellings), F.col("__fold") == F.col("__sp_key"), "left")
    label = F.coalesce(F.col("__decided"), F.col("__sp_label"), F.col("__title"), F.lit(NO_MUNICIPALITY))
    return tmp.withColumn(out, label).drop("__decided", "__title", "__fold", "__sp_key", "__sp_label")


def municipality_labels(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """One row per distinct raw MUNICIPIO value (NULL once) with its clean label."""
    values = raw.select(F.col("MUNICIPIO").alias("municipio")).distinct()
    return with_municipality_label(values, "municipio", spellings).select("municipio", "label")


def group_label(c: Column) -> Column:
    """'Sin grupo' for blanks and placeholders, else the title case."""
    s = clean_text(c)
    key = F.replace(simple_fold(s), F.lit("_"), F.lit(" "))
    return (F.when(s.isNull() | key.isin("sin grupo", "ninguno", "na", "n/a"), F.lit(NO_GROUP))
            .otherwise(F.coalesce(title_case(s), F.lit(NO_GROUP))))


def group_family(c: Column) -> Column:
    """Group label with a leading 'YYYY - ' removed; 'Sin grupo' when nothing is left."""
    label = group_label(c)
    pattern = _U + r"^[0-9]{4}\s*[-–]\s*(.+)$"
    rest = strip_ws(F.regexp_extract(label, pattern, 1))
    fam = F.when(label.rlike(pattern), rest).otherwise(label)
    return F.when(fam == "", F.lit(NO_GROUP)).otherwise(fam)


def group_family_labels(raw: DataFrame) -> DataFrame:
    """One row per distinct raw GRUPO value (NULL once) with its family label."""
    return raw.select(F.col("GRUPO").alias("grupo")).distinct().select("grupo", group_family(F.col("grupo")).alias("familia"))
