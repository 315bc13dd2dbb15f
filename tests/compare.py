"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import numpy as np
import pandas as pd


def frames_match(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9) -> list[str]:
    a = spark_df.toPandas()
    b = duck_df
    problems = []
    if list(a.columns) != list(b.columns):
        return [f"columns differ: {list(a.columns)} vs {list(b.columns)}"]
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    for c in a.columns:
        if a[c].dtype.kind in "fc" or b[c].dtype.kind in "fc":
            a[c] = pd.to_numeric(a[c], errors="coerce").astype(float)
            b[c] = pd.to_numeric(b[c], errors="coerce").astype(float)
        else:
            a[c] = a[c].astype(str).where(a[c].notna(), "<NULL>")
            b[c] = b[c].astype(str).where(b[c].notna(), "<NULL>")
    key = list(a.columns)
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    for c in key:
        if a[c].dtype.kind == "f":
            ok = np.isclose(a[c], b[c], rtol=tol, atol=tol, equal_nan=True)
        else:
            ok = (a[c] == b[c]).to_numpy()
        if not ok.all():
            problems.append(f"{c}: {int((~ok).sum())} values differ")
    return problems
