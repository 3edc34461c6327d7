"""Row-wise column operators. Each works unchanged on batch and streaming frames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_name(name: str) -> str:
    """Each space becomes ``_``; case is kept, so ``pH`` stays ``pH``."""
    return name.replace(" ", "_")


def check_unique(names: Iterable[str], where: str = "columns") -> None:
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    dup = sorted(n for n, k in seen.items() if k > 1)
    if dup:
        raise ValueError(f"{where}: names collide after normalizing: {dup}")


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column in one projection; two columns that normalize alike are an error."""
    names = [normalized_name(c) for c in df.columns]
    check_unique(names)
    return df.toDF(*names)


def tag_source(df: DataFrame, name: str, value: float) -> DataFrame:
    """Add a constant double column naming the source (white 0.0, red 1.0)."""
    return df.withColumn(name, F.lit(float(value)).cast("double"))


def union_sources(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def prediction_label(prediction: Column | str, name: str = "good_quality_prediction") -> Column:
    """``'yes'`` for true, ``'no'`` for false, null for null."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p, F.lit("yes")).when(~p, F.lit("no")).alias(name)


def stored_prediction(c: Column | str = "good_quality_prediction") -> Column:
    """Read a stored ``yes``/``no`` back as a boolean; anything else is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "yes", F.lit(True)).when(c == "no", F.lit(False))


def struct_flatten(df: DataFrame, struct_col: str, keep: list[str] | None = None) -> DataFrame:
    """Lift a struct's fields to top-level columns and drop the envelope; ``keep`` columns stay."""
    return df.select(*(keep or []), f"{struct_col}.*")


def processing_time(at=None) -> Column:
    """One instant for every row: the given ``at``, else the time the query runs."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
