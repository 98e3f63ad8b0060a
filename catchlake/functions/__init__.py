"""Column expressions shared by every job: text parsing, decades, rounding and shares."""

from catchlake.functions.parsing import (
    DECIMAL_PATTERN,
    MEASURE_PATTERN,
    decade,
    measure,
    year_int,
    year_number,
)
from catchlake.functions.numeric import (
    pct,
    round_half_up,
    share_of_total,
)
