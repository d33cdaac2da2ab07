"""Multiset comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None).to_pydatetime().isoformat() if v.tzinfo else v.to_pydatetime().isoformat()
    if isinstance(v, (dt.datetime, dt.date)):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2**53 else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(spark_df, pdf: pd.DataFrame, max_show: int = 5) -> None:
    columns = spark_df.columns
    assert [c.lower() for c in pdf.columns] == [c.lower() for c in columns], (list(pdf.columns), columns)
    pdf = pdf.set_axis(columns, axis=1)
    left = sorted(rows_of_spark(spark_df), key=_key)
    right = sorted(rows_of_pandas(pdf, columns), key=_key)
    if left != right:
        from collections import Counter
        lc, rc = Counter(left), Counter(right)
        only_l = list((lc - rc).elements())[:max_show]
        only_r = list((rc - lc).elements())[:max_show]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; only in spark: {only_l}; only in reference: {only_r}")
