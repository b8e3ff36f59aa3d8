"""Python backends of the enrichment rules: a row-at-a-time UDF and pandas UDFs.

The built-in columns in :mod:`ledgerline.functions.expressions` are the default;
these exist to compare backends, and they differ from it on dirty input:

* the row UDF treats NULL and NaN amounts as the lowest tier and risk, strips all
  Unicode whitespace, upper-cases before filtering letters (so 'ß' becomes 'SS'),
  maps a NULL channel to ``UNKNOWN`` and builds ``UNKNOWN`` keys for missing parts;
* pandas UDFs use right-closed bins, so NULL, NaN and -infinity give a NULL tier,
  and pass a NULL channel through.

Each UDF is built inside a factory so it pickles by value and the Python
workers need nothing but the standard library, pandas and numpy.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import expressions as X

UNKNOWN = "UNKNOWN"


ROW_FIELDS = "tier string, risk_score double, channel_norm string, row_key string"


def enrichment_udf():
    """Row UDF: tier, risk score, normalised channel and row key of one transaction.

    NULL and NaN amounts exceed no limit.  A missing channel is UNKNOWN, or X in the
    row key; without a customer or a date the whole row key is UNKNOWN.
    """
    standard_over, premium_over, risky_channel = X.STANDARD_OVER, X.PREMIUM_OVER, X.HIGH_RISK_CHANNEL
    low, medium, high = X.RISK_LOW, X.RISK_MEDIUM, X.RISK_HIGH
    unknown = UNKNOWN

    def enrich(customer_id, transaction_date, amount, channel):
        tier, risk = "basic", low
        if amount is not None and amount > standard_over:
            tier, risk = "standard", medium
            if amount > premium_over:
                tier = "premium"
                if channel == risky_channel:
                    risk = high
        letters = unknown
        if channel is not None:
            letters = re.sub("[^A-Z]", "", channel.strip().upper())
        key = unknown
        if customer_id is not None and transaction_date is not None:
            start = channel[:3].upper() if channel else "X"
            key = f"{customer_id}_{transaction_date.replace('-', '')}_{start}"
        return tier, risk, letters, key

    return F.udf(enrich, ROW_FIELDS, useArrow=False)


def tier_pandas_udf():
    """pandas UDF: right-closed bins (-inf, 1000], (1000, 3000], (3000, inf).

    Values outside every bin (NULL, NaN, -infinity) give NULL.
    """

    def tier(amount: pd.Series) -> pd.Series:
        a = amount.astype("float64")
        out = np.full(len(a), None, dtype=object)
        out[(a > -np.inf) & (a <= 1000)] = "basic"
        out[(a > 1000) & (a <= 3000)] = "standard"
        out[a > 3000] = "premium"
        return pd.Series(out, index=amount.index)

    return F.pandas_udf(tier, T.StringType())


def normalize_channel_pandas_udf():
    """pandas UDF: strip, upper-case, keep A-Z per batch; NULL stays NULL."""

    def normalize(channel: pd.Series) -> pd.Series:
        return channel.str.strip().str.upper().str.replace("[^A-Z]", "", regex=True)

    return F.pandas_udf(normalize, T.StringType())


def udf_columns(amount: str = "amount", channel: str = "channel",
                customer_id: str = "customer_id",
                transaction_date: str = "transaction_date") -> dict[str, Column]:
    """The four enrichment columns computed with one row UDF, which runs once per row."""
    enriched = enrichment_udf()(F.col(customer_id), F.col(transaction_date), F.col(amount), F.col(channel))
    return {name: enriched[name] for name in ("tier", "risk_score", "channel_norm", "row_key")}


def pandas_columns(amount: str = "amount", channel: str = "channel") -> dict[str, Column]:
    """Tier and normalised channel computed with pandas UDFs."""
    return {
        "tier": tier_pandas_udf()(F.col(amount)),
        "channel_norm": normalize_channel_pandas_udf()(F.col(channel)),
    }
