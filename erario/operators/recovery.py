"""Extraction records held against the credit files: amounts that cannot be, and agency codes that names give back."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from erario.functions.text import WHITE_SPACE
from erario.operators.extraction import AGENCY_RANGE, type_extractions, with_only_bad_code


def with_official_credit(stg_pdf: DataFrame, official: DataFrame) -> DataFrame:
    """Staged records with the official credit of their agency and year (NULL where there is none) and whether they exceed it.

    ``official`` has one row per agency and year, so it goes to every task;
    dealt by these few keys, the records of one would pile up in one task.
    """
    joined = stg_pdf.join(F.broadcast(official), ["inciso", "fiscal_year"], "left")
    return joined.withColumn("implausible", F.coalesce(F.col("monto") > F.col("official_credit"), F.lit(False)))


def document_plausibility(checked: DataFrame) -> DataFrame:
    """Per document: its records, those that could be checked, and number and sum of those that exceed the official credit."""
    return checked.groupBy("pdf_source_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("official_credit").alias("n_checked"),
        F.count_if("implausible").alias("n_implausible"),
        F.sum(F.when(F.col("implausible"), F.col("monto")).otherwise(0.0)).alias("implausible_monto"),
    )


def folded(name: str) -> str:
    """A name without accents, case and differences in white space."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return re.sub(f"[{WHITE_SPACE}]+", " ", plain.lower()).strip(" ")


@F.pandas_udf(T.StringType())
def folded_names(names: pd.Series) -> pd.Series:
    return names.map(folded, na_action="ignore")


def codes_by_name(stg_credits: DataFrame) -> DataFrame:
    """(folded, code): folded agency names of the credit lines that belong to one agency alone."""
    pairs = stg_credits.filter(F.col("org_nombre").isNotNull()).select("org_id", "org_nombre").distinct().withColumn("folded", folded_names("org_nombre"))
    return pairs.groupBy("folded").agg(F.min("org_id").alias("code"), F.max("org_id").alias("last")).filter("code = last").drop("last")


def recovered_extractions(raw_pdf: DataFrame, stg_credits: DataFrame) -> DataFrame:
    """Records that staging drops for their agency code alone, with the code that their agency's name stands for.

    ``inciso_original`` keeps the code as it was extracted. Names that no
    credit line has, or that several agencies share, recover nothing.
    """
    dropped = with_only_bad_code(raw_pdf).withColumn("folded", folded_names("denominacion_inciso"))
    codes = codes_by_name(stg_credits).filter(F.col("code").between(*AGENCY_RANGE))
    named = dropped.join(codes, "folded").withColumn("inciso_original", F.col("inciso")).withColumn("inciso", F.col("code").cast("string"))
    typed = type_extractions(named, keep=("inciso_original",))
    return typed.select("inciso", "inciso_original", "denominacion_inciso", "categoria", "monto", "fiscal_year", "pdf_source_file", "data_source")
