"""Dashboard slicer expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age groups of the age slicer, in display order.
AGE_GROUPS = ("under 18", "18-25", "26-35", "36-45", "46-55", "56+", "Unknown")


def age_group(age: Column | str) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a.isNull(), "Unknown")
        .when(a < 18, "under 18")
        .when(a <= 25, "18-25")
        .when(a <= 35, "26-35")
        .when(a <= 45, "36-45")
        .when(a <= 55, "46-55")
        .otherwise("56+")
    )


def month_start(d: Column | str) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")
