"""The previous behaviour export, read back as text: typing, validation, upsert and comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions import most_watch, total_duration
from viewlens.model import DURATION_COLUMNS, PROFILE_COLUMNS, PROFILE_SCHEMA, TAXONOMY

NUMBER_COLUMNS = (*DURATION_COLUMNS, "TotalDuration", "recency", "frequency")
DATE_COLUMNS = ("latest_date", "report_date")
LABELS = tuple(c.label for c in TAXONOMY)

_INTEGER_TEXT = r"^-?[0-9]+\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TYPES = {f.name: f.dataType for f in PROFILE_SCHEMA.fields}


def number_value(cell: str) -> Column:
    """Integer value of a text cell that is an optional '-' and digits only, within the column's type."""
    c = F.col(cell)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(_TYPES[cell]))


def date_value(cell: str) -> Column:
    """Date value of a ``yyyy-MM-dd`` text cell naming a real day."""
    c = F.col(cell)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def label_ok(cell: str = "most_watch") -> Column:
    return F.coalesce(F.col(cell).isin(*LABELS), F.lit(False))


def first_failing_column() -> Column:
    """Name of the first column, in profile order, whose text does not convert; NULL when all do."""
    checks = [(c, number_value(c).isNull()) for c in NUMBER_COLUMNS] + [(c, date_value(c).isNull()) for c in DATE_COLUMNS]
    checks.append(("most_watch", ~label_ok()))
    order = {name: i for i, name in enumerate(PROFILE_COLUMNS)}
    checks.sort(key=lambda pair: order[pair[0]])
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def restore_taste(cell: str = "taste") -> Column:
    """The exported taste with the leading space the CSV read lost; ``''`` for a NULL cell."""
    return F.when(F.col(cell).isNull(), F.lit("")).otherwise(F.concat(F.lit(" "), F.col(cell)))


def type_snapshot(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the text export into typed profile rows and rows that do not type.

    Returns (typed rows in the profile's types, rejected rows with their 13
    cells and ``failing_column``).  Repeated rows and contracts are kept.
    """
    marked = snapshot.withColumn("failing_column", first_failing_column())
    typed = marked.filter(F.col("failing_column").isNull()).select(
        "Contract",
        *[number_value(c).alias(c) for c in NUMBER_COLUMNS[:-2]],
        *[date_value(c).alias(c) for c in DATE_COLUMNS],
        number_value("recency").alias("recency"),
        number_value("frequency").alias("frequency"),
        "most_watch",
        restore_taste().alias("taste"),
    ).select(*PROFILE_COLUMNS)
    rejected = marked.filter(F.col("failing_column").isNotNull())
    return typed, rejected


def validation_reasons(snapshot: DataFrame) -> DataFrame:
    """Every export row failing a check, cells unchanged, with the sorted names of all its failed checks."""
    digits_only = reduce(
        lambda a, b: a & b, [F.coalesce(F.col(c).rlike(_INTEGER_TEXT), F.lit(False)) for c in NUMBER_COLUMNS]
    )
    numbers_ok = reduce(lambda a, b: a & b, [number_value(c).isNotNull() for c in NUMBER_COLUMNS])
    dates_ok = reduce(lambda a, b: a & b, [date_value(c).isNotNull() for c in DATE_COLUMNS])
    values = [number_value(c) for c in DURATION_COLUMNS]
    expected_label = most_watch(values)
    expected_taste = F.concat_ws(" ", *[F.when(v != 0, F.lit(cat.label)) for cat, v in zip(TAXONOMY, values)])
    # Distinct rows per contract: a partially aggregated distinct count, joined back.
    cells = F.struct(*[F.col(c) for c in PROFILE_COLUMNS])
    per_contract = snapshot.groupBy("Contract").agg(F.countDistinct(cells).alias("_distinct_rows"))
    checks = [
        ("bad_number", ~digits_only),
        ("bad_date", ~dates_ok),
        ("bad_label", ~label_ok()),
        ("total_mismatch", numbers_ok & (number_value("TotalDuration") != total_duration(values))),
        ("label_mismatch", numbers_ok & label_ok() & (F.col("most_watch") != expected_label)),
        ("taste_mismatch", numbers_ok & (F.coalesce(F.col("taste"), F.lit("")) != expected_taste)),
        ("duplicate_contract", F.col("_distinct_rows") >= 2),
    ]
    flagged = snapshot.join(per_contract, "Contract").withColumn(
        "reasons",
        F.array_sort(F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())),
    )
    return flagged.filter(F.size("reasons") > 0).select(*PROFILE_COLUMNS, "reasons")


def latest_per_contract(typed: DataFrame) -> DataFrame:
    """One row per contract: the greatest, comparing columns in profile order."""
    best = F.max(F.struct(*[F.col(c).alias(c) for c in PROFILE_COLUMNS]))
    return typed.groupBy("Contract").agg(best.alias("_b")).select("_b.*")


def upsert_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merges this period's profiles into the previous table: the new row wins, absent contracts keep their old row."""
    kept = old.join(new.select("Contract"), "Contract", "left_anti")
    return new.select(*PROFILE_COLUMNS).unionByName(kept.select(*PROFILE_COLUMNS))


def compare_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per contract in either: new, lost or kept, old and new totals, and whether the favourite changed."""
    o = old.select(
        "Contract", F.col("TotalDuration").alias("old_total"), F.col("most_watch").alias("_old_fav"), F.lit(True).alias("_o")
    )
    n = new.select(
        "Contract", F.col("TotalDuration").alias("new_total"), F.col("most_watch").alias("_new_fav"), F.lit(True).alias("_n")
    )
    both = o.join(n, "Contract", "full_outer").withColumn("_in_old", F.coalesce(F.col("_o"), F.lit(False)))
    both = both.withColumn("_in_new", F.col("_n"))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    status = F.when(in_new & F.col("_in_old"), "kept").when(in_new, "new").otherwise("lost")
    return both.select(
        "Contract",
        status.alias("status"),
        "old_total",
        "new_total",
        F.when(in_new & F.col("_in_old"), F.col("new_total") - F.col("old_total")).alias("total_change"),
        F.coalesce(in_new & F.col("_in_old") & (F.col("_old_fav") != F.col("_new_fav")), F.lit(False)).alias(
            "favourite_changed"
        ),
    )


def share_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """For contracts in both, each category's share of watch time now minus its share before.

    A share is NULL when its profile's total is 0 or less, and so is its change.
    """
    def shares(df: DataFrame, prefix: str) -> DataFrame:
        total = F.col("TotalDuration")
        return df.select(
            "Contract",
            *[
                F.when(total > 0, F.col(c.column).cast("double") / total.cast("double")).alias(f"{prefix}{c.label}")
                for c in TAXONOMY
            ],
        )

    both = shares(old, "_o").join(shares(new, "_n"), "Contract")
    return both.select(
        "Contract",
        *[(F.col(f"_n{c.label}") - F.col(f"_o{c.label}")).alias(f"{c.label.lower()}_change") for c in TAXONOMY],
    )
