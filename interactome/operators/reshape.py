"""Protein-group splitting and the clean long observations built on it.

A protein group is a ``;`` list of accessions that one peptide cannot tell
apart; its molecular weights come in a parallel list.  Splitting pairs the two
lists by position and copies every other column, so each member carries the
full quantity of its row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from interactome.functions import (
    estimate_length,
    fill_quantity,
    parse_number,
    strip_space,
)
from interactome.functions.text import sql_missing_to_null, sql_parse_number, sql_strip_space
from interactome.sources.tables import REPORT_COLUMNS


def _has_delimiter(columns: Sequence[str], delimiter: str) -> Column:
    test = F.lit(False)
    for c in columns:
        test = test | F.coalesce(F.col(c).contains(delimiter), F.lit(False))
    return test


def _members(c: str, split: Column, delimiter: str) -> Column:
    """The members of ``c``: a split list, a null counting as one null member."""
    parts = F.split(F.col(c), re.escape(delimiter), -1)
    return F.when(split, F.coalesce(parts, F.array(F.lit(None).cast("string")))).otherwise(
        F.array(F.col(c))
    )


def member_counts(
    df: DataFrame, columns: Sequence[str] = ("accessions", "mol_weight"), delimiter: str = ";"
) -> DataFrame:
    """Add ``_split`` (any column holds the delimiter) and ``_n_<column>`` member counts."""
    split = _has_delimiter(columns, delimiter)
    out = df.withColumn("_split", split)
    for c in columns:
        out = out.withColumn(f"_m_{c}", _members(c, F.col("_split"), delimiter))
        out = out.withColumn(f"_n_{c}", F.size(f"_m_{c}"))
    return out


def _aligned(columns: Sequence[str]) -> Column:
    first = F.col(f"_n_{columns[0]}")
    test = F.lit(True)
    for c in columns[1:]:
        test = test & (F.col(f"_n_{c}") == first)
    return test


def split_mismatches(
    report: DataFrame, columns: Sequence[str] = ("accessions", "mol_weight"), delimiter: str = ";"
) -> DataFrame:
    """Rows whose lists split into different numbers of members, with both counts.

    A row without the delimiter in any column is never listed; a null counts
    as one member.  Every input column is kept, followed by ``n_<column>``.
    """
    counted = member_counts(report, columns, delimiter)
    counts = {f"n_{c}": F.col(f"_n_{c}") for c in columns}
    return counted.filter(~_aligned(columns)).select(*report.columns, *[v.alias(k) for k, v in counts.items()])


def split_aligned(
    report: DataFrame,
    columns: Sequence[str] = ("accessions", "mol_weight"),
    delimiter: str = ";",
    keep_raw: bool = False,
    keep_mismatched: bool = False,
) -> DataFrame:
    """One row per list member, the lists of ``columns`` split in lockstep.

    A row without the delimiter passes through untouched, with ``position`` 1
    and ``n_members`` 1.  Otherwise member ``i`` of every column pairs with
    member ``i`` of the others, each stripped of surrounding white space.
    Rows whose lists differ in length give nothing here (see
    :func:`split_mismatches`), unless ``keep_mismatched`` is set: then each
    such row appears once with null members and ``mismatched`` true, so one
    pass can both split the good rows and count the bad ones.  With
    ``keep_raw`` the unstripped member of the first column is kept as
    ``raw_member``.
    """
    counted = member_counts(report, columns, delimiter)
    first = columns[0]
    if keep_mismatched:
        counted = counted.withColumn("_aligned", _aligned(columns))
        firsts = F.when(F.col("_aligned"), F.col(f"_m_{first}")).otherwise(F.array(F.lit(None).cast("string")))
    else:
        counted = counted.filter(_aligned(columns)).withColumn("_aligned", F.lit(True))
        firsts = F.col(f"_m_{first}")
    others = [c for c in report.columns if c not in columns]
    exploded = counted.select(
        *others,
        "_split",
        "_aligned",
        *[f"_m_{c}" for c in columns[1:]],
        F.col(f"_n_{first}").alias("n_members"),
        F.posexplode(firsts).alias("_pos", "_raw"),
    )
    member = {first: F.col("_raw")}
    for c in columns[1:]:
        member[c] = F.when(F.col("_aligned"), F.get(F.col(f"_m_{c}"), F.col("_pos")))
    out_cols = []
    for c in report.columns:
        if c in columns:
            out_cols.append(F.when(F.col("_split"), strip_space(member[c])).otherwise(member[c]).alias(c))
        else:
            out_cols.append(F.col(c))
    out_cols.append((F.col("_pos") + 1).cast("int").alias("position"))
    out_cols.append(F.col("n_members").cast("int").alias("n_members"))
    if keep_raw:
        out_cols.append(F.col("_raw").alias("raw_member"))
    if keep_mismatched:
        out_cols.append((~F.col("_aligned")).alias("mismatched"))
    return exploded.select(*out_cols)


def split_protein_groups(report: DataFrame) -> DataFrame:
    """The report with one row per protein-group member (accession, mol_weight aligned)."""
    out = split_aligned(report, ("accessions", "mol_weight"))
    cols = [c if c != "accessions" else F.col("accessions").alias("accession") for c in out.columns]
    return out.select(*cols)


def observations(report: DataFrame, keep: Sequence[str] = (), keep_mismatched: bool = False) -> DataFrame:
    """Clean long observations: one row per report row and group member.

    ``prey`` is the stripped accession, ``weight`` the parsed member weight,
    ``quantity`` the parsed quantity with missing as 0.0, and ``length`` the
    floored weight / 110.  ``quantified`` tells whether the quantity text
    parsed before the zero fill.  Mismatched rows give nothing, or with
    ``keep_mismatched`` one row each with a null prey and ``mismatched``
    true.  Extra report columns named in ``keep`` are carried along.
    """
    base = report.select("source_file", "run", "accessions", "mol_weight", "quantity", *keep)
    split = split_aligned(base, ("accessions", "mol_weight"), keep_mismatched=keep_mismatched)
    if keep_mismatched:
        keep = (*keep, "mismatched")
    parsed_quantity = parse_number("quantity")
    weight = parse_number("mol_weight")
    return split.select(
        "source_file",
        "run",
        strip_space("accessions").alias("prey"),
        "position",
        weight.alias("weight"),
        fill_quantity(parsed_quantity).alias("quantity"),
        estimate_length(weight).alias("length"),
        parsed_quantity.isNotNull().alias("quantified"),
        *keep,
    )


def named_groups(report: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Per report row, the ``keep`` columns and ``preys``, the distinct preys it names, sorted.

    Mismatched rows give nothing; null and empty members are no preys.
    """
    members = F.transform("_m_accessions", lambda m: strip_space(m))
    preys = F.array_sort(F.array_distinct(F.filter(members, lambda m: m.isNotNull() & (m != ""))))
    return member_counts(report).filter(_aligned(("accessions", "mol_weight"))).select(*keep, preys.alias("preys"))


def named_preys(report: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Per report row and distinct prey it names, the ``keep`` columns and whether the row names it ``alone``."""
    return named_groups(report, keep).select(*keep, (F.size("preys") == 1).alias("alone"), F.explode("preys").alias("prey"))


def _clean_report_sql() -> str:
    cols = ", ".join(f"{sql_missing_to_null(c)} AS {c}" for c in REPORT_COLUMNS)
    return f"SELECT source_file, landed_at, {cols}, precursor_id AS stored_precursor FROM peptide_report"


def _members_sql() -> str:
    return f"""
    SELECT *,
      CASE WHEN is_split THEN coalesce(string_split(accessions, ';'), [NULL::VARCHAR]) ELSE [accessions] END AS acc_m,
      CASE WHEN is_split THEN coalesce(string_split(mol_weight, ';'), [NULL::VARCHAR]) ELSE [mol_weight] END AS mw_m
    FROM (SELECT *, coalesce(contains(accessions, ';'), false) OR coalesce(contains(mol_weight, ';'), false) AS is_split
          FROM ({_clean_report_sql()}))"""


def _observations_sql() -> str:
    return f"""
    SELECT source_file, landed_at, run, {sql_strip_space('acc')} AS prey, acc AS raw_member, position,
           {sql_parse_number('mw')} AS weight,
           coalesce({sql_parse_number('quantity')}, 0.0) AS quantity,
           floor({sql_parse_number('mw')} / 110) AS length,
           {sql_parse_number('quantity')} IS NOT NULL AS quantified
    FROM (SELECT source_file, landed_at, run, quantity,
                 unnest(acc_m) AS acc, unnest(mw_m) AS mw, unnest(generate_series(1, len(acc_m))) AS position
          FROM ({_members_sql()}) WHERE len(acc_m) = len(mw_m))"""


# Reference SQL (DuckDB, tables as views) for the clean observations.
OBSERVATIONS_SQL = _observations_sql()

# Reference SQL for the rows whose member lists differ in length.
SPLIT_MISMATCHES_SQL = f"""
SELECT source_file, run, accessions, mol_weight, quantity, precursor_id,
       CAST(len(acc_m) AS INTEGER) AS n_accessions, CAST(len(mw_m) AS INTEGER) AS n_weights
FROM ({_members_sql()}) WHERE len(acc_m) <> len(mw_m)"""

# Reference SQL for the report expanded by protein-group member.
SPLIT_PROTEIN_GROUPS_SQL = f"""
SELECT source_file, landed_at, run,
       CASE WHEN is_split THEN {sql_strip_space('acc')} ELSE acc END AS accession,
       CASE WHEN is_split THEN {sql_strip_space('mw')} ELSE mw END AS mol_weight,
       CAST(position AS INTEGER) AS position, CAST(n AS INTEGER) AS n_members,
       quantity, av_log2_quantity, genes, precursor_id
FROM (SELECT *, unnest(acc_m) AS acc, unnest(mw_m) AS mw, unnest(generate_series(1, len(acc_m))) AS position,
             len(acc_m) AS n
      FROM ({_members_sql()}) WHERE len(acc_m) = len(mw_m))"""

# Reference SQL for the preys that each row names.
NAMED_PREYS_SQL = f"""
SELECT run, stored_precursor, len(preys) = 1 AS alone, unnest(preys) AS prey FROM (
    SELECT run, stored_precursor, list_distinct([{sql_strip_space('m')} for m in acc_m if {sql_strip_space('m')} <> '']) AS preys
    FROM ({_members_sql()}) WHERE len(acc_m) = len(mw_m))"""
