"""DuckDB building blocks for the reference SQL of the sample jobs.

Each job module states its full reference SQL as a top-level constant built from these pieces, so
that the same reading rules (trimming, decimal text, grade, hold-out hash, frozen model) are written
once for the SQL side as they are once for the Spark side.
"""

from __future__ import annotations

from cuvee.schema import MEASUREMENTS

# White space trimmed from lab text: space, tab, LF, CR, FF, VT and the no-break space.
TRIM_SET = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)"


def number_sql(col: str) -> str:
    t = f"trim({col}, {TRIM_SET})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN CAST({t} AS DOUBLE) END")


def grade_sql(col: str = "quality") -> str:
    t = f"trim({col}, {TRIM_SET})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def holdout_sql(text: str) -> str:
    return f"(('0x' || substr(md5('1:' || {text}), 1, 8))::BIGINT % 100 < 20)"


def margin_sql(alcohol: str = "alcohol", volatile_acidity: str = "volatile_acidity",
               sulphates: str = "sulphates") -> str:
    return (f"CASE WHEN {alcohol} IS NULL OR {volatile_acidity} IS NULL OR {sulphates} IS NULL THEN NULL ELSE CAST("
            f"(CASE WHEN {alcohol} <= 10.25 THEN -0.75 WHEN {alcohol} <= 11.75 THEN -0.25 ELSE 0.5 END)"
            f" + 0.5 * (CASE WHEN {volatile_acidity} <= 0.3125 THEN 0.25 ELSE -0.5 END)"
            f" + 0.5 * (CASE WHEN {sulphates} <= 0.5 THEN -0.25 ELSE 0.25 END) AS DOUBLE) END")


RAW_SAMPLES = ("(SELECT *, CAST(0.0 AS DOUBLE) AS is_red FROM white_wine "
               "UNION ALL BY NAME SELECT *, CAST(1.0 AS DOUBLE) AS is_red FROM red_wine)")

NUMBERS = ", ".join(f"{number_sql(m)} AS {m}" for m in MEASUREMENTS)

# Samples with numbers, grade, label, hold-out flag and frozen-model margin.
SAMPLES_CTE = f"""
s0 AS (
  SELECT sample_id, is_red, {NUMBERS}, {grade_sql()} AS quality_value,
         {holdout_sql("CAST(sample_id AS VARCHAR)")} AS holdout
  FROM {RAW_SAMPLES}
),
s AS (
  SELECT *, quality_value >= 7 AS label, {margin_sql()} AS margin FROM s0
),
scored AS (
  SELECT *, 1.0 / (1.0 + exp(-2.0 * margin)) AS probability, margin > 0 AS prediction FROM s
)"""


def exact_auc_sql(source: str, group: str = "") -> str:
    """Pairwise-count AUC per group over ``source`` (columns probability, label)."""
    gsel = f"{group}, " if group else ""
    gby = f"GROUP BY {group}" if group else ""
    return f"""
c AS (SELECT {gsel}probability, count_if(label) AS pos, count_if(NOT label) AS neg
      FROM {source} WHERE label IS NOT NULL AND probability IS NOT NULL GROUP BY {gsel}probability),
b AS (SELECT *, coalesce(sum(neg) OVER (
        {"PARTITION BY " + group if group else ""} ORDER BY probability
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c),
a AS (SELECT {gsel}CAST(coalesce(sum(pos + neg), 0) AS BIGINT) AS rows,
             CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
             coalesce(sum(neg), 0) AS negatives,
             sum(pos * (neg_below + 0.5 * neg)) AS u
      FROM b {gby})
SELECT {gsel}rows, positives,
       CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS auc
FROM a"""
