"""The labeled height survey: validated class labels and plausible heights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import functions as mf

# Accepted spellings of the two classes after trimming and lower-casing.
LABEL_SPELLINGS = {"male": "Male", "m": "Male", "female": "Female", "f": "Female"}

# Plausible heights in inches; values outside are other units or typos.
MIN_HEIGHT_INCHES = 48.0
MAX_HEIGHT_INCHES = 90.0


def load_height_survey(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate survey rows into (kept, rejected).

    ``sex`` is trimmed and compared ignoring case against
    :data:`LABEL_SPELLINGS`; any other or null value is rejected.  ``height``
    must be present, not NaN and within 48 to 90 inches inclusive; it is not
    converted from other units.  Repeat submissions carry distinct subject ids
    and are all kept.
    """
    spell = F.create_map(*[x for k, v in LABEL_SPELLINGS.items() for x in (F.lit(k), F.lit(v))])
    label = F.element_at(spell, F.lower(mf.strip(F.col("sex"))))
    h = F.col("height")
    plausible = (
        h.isNotNull() & ~F.isnan(h) & (h >= MIN_HEIGHT_INCHES) & (h <= MAX_HEIGHT_INCHES)
    )
    staged = raw.select("subject_id", "sex", "height", label.alias("label")).withColumn(
        "reason",
        F.when(F.col("label").isNull(), F.lit("sex is not a known class"))
        .when(~F.coalesce(plausible, F.lit(False)), F.lit("height is not a plausible inch value")),
    )
    kept = staged.where(F.col("reason").isNull()).select("subject_id", "label", "height")
    rejected = staged.where(F.col("reason").isNotNull()).select(
        "subject_id", "sex", "height", "reason"
    )
    return kept, rejected
