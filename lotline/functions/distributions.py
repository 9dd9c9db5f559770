"""Tail probabilities for hypothesis tests.

The F and t tail probabilities are regularised incomplete beta functions, evaluated with the Apache
Commons Math library bundled with Spark.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-9


def f_upper_tail(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return P(F > statistic) for the given degrees of freedom, floored at ``MIN_P_VALUE``."""
    x = F.try_divide(dof_within, dof_within + dof_between * statistic)
    p_value = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        dof_within / 2.0,
        dof_between / 2.0,
    )
    return F.when(x.isNotNull(), F.greatest(p_value.cast("double"), F.lit(MIN_P_VALUE)))


def t_two_sided_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return P(|T| > |statistic|) for Student's t, using the fact that T squared is F-distributed."""
    return f_upper_tail(statistic * statistic, F.lit(1.0), degrees_of_freedom)
