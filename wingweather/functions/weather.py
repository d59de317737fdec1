"""Parse numeric measures from encoded weather fields, such as `130,1,N,0036,1` for wind."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality codes that flag the preceding value as suspect or erroneous.
SUSPECT_QUALITY_CODES = "2367"

# Sentinel value reported when there is no cloud ceiling.
UNLIMITED_CEILING_M = 22000


class MeasureSpec(NamedTuple):
    """Position and format of a measure in its comma-separated field. `piece` is a 1-based index."""

    field: str
    piece: int
    digits: int
    signed: bool = False
    tenths: bool = False


MEASURE_SPECS = {
    "wind_dir": MeasureSpec("wnd", piece=1, digits=3),
    "wind_ms": MeasureSpec("wnd", piece=4, digits=4, tenths=True),
    "ceiling_m": MeasureSpec("cig", piece=1, digits=5),
    "visibility_m": MeasureSpec("vis", piece=1, digits=6),
    "temp_c": MeasureSpec("tmp", piece=1, digits=4, signed=True, tenths=True),
    "dew_c": MeasureSpec("dew", piece=1, digits=4, signed=True, tenths=True),
    "pressure_hpa": MeasureSpec("slp", piece=1, digits=5, tenths=True),
}


def measure(name: str, struct_col: str | None = None) -> Column:
    """Parse a measure in `MEASURE_SPECS` from the top-level columns, or from `struct_col` if given.

    Returns null if the value is missing, malformed, the all-nines sentinel, or flagged as suspect.
    """
    spec = MEASURE_SPECS[name]
    field = f"{struct_col}.{spec.field}" if struct_col else spec.field
    pattern = "".join(
        [
            r"\A" + "[^,]*," * (spec.piece - 1),
            "[+-]" if spec.signed else "",
            f"(?!9{{{spec.digits}}})[0-9]{{{spec.digits}}}",
            rf"(?:\z|,(?![{SUSPECT_QUALITY_CODES}](?:,|\z)))",
        ]
    )
    width = spec.digits + spec.signed
    raw_value = f"int(right(substring_index({field}, ',', {spec.piece}), {width}))"
    if spec.piece == 1:
        raw_value = f"int(left({field}, {width}))"
    value = f"{raw_value} / 10" if spec.tenths else raw_value
    return F.expr(f"CASE WHEN {field} RLIKE r'{pattern}' THEN {value} END AS {name}")


def parse_all_measures(struct_col: str | None = None) -> list[Column]:
    return [measure(name, struct_col) for name in MEASURE_SPECS]
