import math
import numbers

import numpy as np
import pandas as pd


def cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, numbers.Number):
        return repr(round(float(v), 6))
    return str(v)


def normalized(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows as comparable text, sorted, so two results compare as multisets."""
    out = pdf.astype(object).apply(lambda s: s.map(cell)) if len(pdf) else pdf.astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def rows(df, order=None):
    """Collect a small Spark result as a list of tuples (optionally sorted)."""
    out = [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]
    return out
