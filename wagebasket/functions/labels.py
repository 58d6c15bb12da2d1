"""Czech labels used in the study's results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wage trends: fall, no change, rise.
FALL = "Pokles"
NO_CHANGE = "Beze změny"
RISE = "Nárůst"

# Whether prices rose markedly faster than wages: yes, no.
GAP = "ANO – ceny rostly výrazně rychleji než mzdy"
NO_GAP = "NE"


def trend_label(change: Column) -> Column:
    """Label the direction of a rounded change. A null change is labelled as a rise."""
    return F.when(change < 0, FALL).when(change == 0, NO_CHANGE).otherwise(RISE)


def gap_label(gap: Column, threshold: float) -> Column:
    """Flag a gap strictly above the threshold. A null gap is not flagged."""
    return F.when(gap > threshold, GAP).otherwise(NO_GAP)
