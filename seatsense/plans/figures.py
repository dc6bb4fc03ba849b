"""The published daily documents read back as one row per figure, with its change since the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from seatsense.plans.report import AGE_ROW, DAY_ROW, GENDER_ROW, MONTH_ROW, PARTY_ROW, TIME_ROW

#: Sections that are lists: where the document has them, and their elements. An element's first field is its
#: label, and every other number in it is a figure.
LISTS = {"time_slot": TIME_ROW, "day_slot": DAY_ROW, "monthly": MONTH_ROW, "report.age_group": AGE_ROW, "report.gender": GENDER_ROW,
         "report.party_size_distribution": PARTY_ROW}
MEAN = "avg_party_size"


def _document_schema() -> str:
    fields = {"": [], "report.": [f"{MEAN}:double"]}
    for path, element in LISTS.items():
        fields["report." if path.startswith("report.") else ""].append(f"{path.split('.')[-1]}:array<{element}>")
    return f"struct<{','.join(fields[''])},report:struct<{','.join(fields['report.'])}>>"


def _elements(path: str, element: str) -> Column:
    """The elements of a list, each with its section, label, place and figures."""
    label, *others = StructType.fromDDL(f"row {element}")["row"].dataType.fields
    figures = [f.name for f in others if isinstance(f.dataType, NumericType)]
    section = path.split(".")[-1]
    return F.transform(F.coalesce(F.col(f"document.{path}"), F.array()), lambda row, at: F.struct(
        F.lit(section).alias("section"), row[label.name].cast("string").alias("label"), at.alias("at"),
        F.array(*[F.struct(F.lit(name).alias("measure"), row[name].cast("double").alias("value")) for name in figures]).alias("figures")))


def figure_changes(documents: DataFrame) -> DataFrame:
    """Every number in the daily documents (``run_date``, ``document``), and how it moved since the day before.

    Returns ``run_date``, ``section``, ``label``, ``occurrence``, ``measure``, ``value`` and ``change``. Elements of a section
    may share a label, as 18:00 and 18:30 do; ``occurrence`` numbers them in the order of the document. ``change`` is NULL
    if the day before has no document or no such figure. A figure that is NULL has no row.
    """
    parsed = documents.select("run_date", F.from_json("document", _document_schema()).alias("document"))
    mean = F.array(F.struct(F.lit(MEAN).alias("section"), F.lit(None).cast("string").alias("label"), F.lit(0).alias("at"),
                            F.array(F.struct(F.lit(MEAN).alias("measure"), F.col(f"document.report.{MEAN}").alias("value"))).alias("figures")))
    rows = parsed.select("run_date", F.explode(F.concat(*[_elements(*part) for part in LISTS.items()], mean)).alias("row")).select("run_date", "row.*")
    same_label = Window.partitionBy("run_date", "section", "label").orderBy("at")
    figures = (rows.withColumn("occurrence", F.row_number().over(same_label))
               .select("run_date", "section", "label", "occurrence", F.explode("figures").alias("figure"))
               .select("run_date", "section", "label", "occurrence", "figure.*").where(F.col("value").isNotNull()))
    history = Window.partitionBy("section", "label", "occurrence", "measure").orderBy("run_date")
    before = F.lag(F.struct("run_date", "value")).over(history)
    day_before = F.when(F.col("before.run_date") == F.date_sub("run_date", 1), F.col("before.value"))
    return (figures.withColumn("before", before).withColumn("change", F.round(F.col("value") - day_before, 1)).drop("before"))
