"""Deterministic random sampling seeded by row key, so that task retries produce the same values."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, shiftrightunsigned, xxhash64


def sample_poisson(mean: Column, *key_cols: Column) -> Column:
    """Draw one Poisson sample per row. `mean` must be a whole number.

    Uses inverse transform sampling: the key is hashed to a uniform value, and rows with the same mean share one
    vectorised CDF lookup.
    """

    @pandas_udf("long")
    def poisson(means: pd.Series, uniforms: pd.Series) -> pd.Series:
        samples = np.zeros(len(means), np.int64)
        uniform_values = uniforms.to_numpy()
        for rate, row_indices in means.groupby(means).indices.items():
            if rate:
                # Truncate the support where the tail probability falls below double precision.
                half_width = int(9 * np.sqrt(rate)) + 12
                support = np.arange(max(0, rate - half_width), rate + half_width)
                log_mass = np.concatenate([[0], np.cumsum(np.log(rate / support[1:]))])
                cumulative_mass = np.cumsum(np.exp(log_mass - log_mass.max()))
                samples[row_indices] = support[
                    np.searchsorted(
                        cumulative_mass,
                        uniform_values[row_indices] * cumulative_mass[-1],
                    )
                ]
        return pd.Series(samples)

    return poisson(
        mean.cast("long"), shiftrightunsigned(xxhash64(*key_cols), 11) / 2**53
    )
