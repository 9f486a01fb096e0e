"""Forecast the probability that a modem's next reading is red, given its last two readings."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.functions.rules import SNR_LIMIT
from plantwatch.models.saved import SavedModel
from plantwatch.operators.readings import build_snr_history
from plantwatch.operators.sequences import Lead, Lag, with_window_measures
from plantwatch.schemas import SNR_COLUMN

# SNR band edges in dB relative to the limit; narrower near it, where the outcome is least certain.
_BAND_EDGES = (-6, -3, -1, 0, 1, 2, 4, 6)
_NUM_BANDS = len(_BAND_EDGES) + 1
_NUM_RED_BANDS = _BAND_EDGES.index(0) + 1
# Prior pseudo-counts: the examples a colour, or a finer cell, needs to outweigh its parent estimate.
_COLOUR_PRIOR = 2
_CELL_PRIOR = 20


def build_forecast_examples(readings: DataFrame) -> DataFrame:
    """Return each reading with the previous SNR and the next reading's time and flag, if any."""
    history = build_snr_history(readings).withColumnRenamed(SNR_COLUMN, "snr")
    window_measures = {
        "previous_snr": Lag("snr"),
        "next_time": Lead("poll_time"),
        "next_red": Lead("mer_flag"),
    }
    examples = with_window_measures(
        history, ["equip_addr"], ["poll_time"], window_measures
    )
    return examples.select("poll_no", "equip_addr", "snr", *window_measures)


def _cell_index() -> Column:
    """Return the index of the (current, previous) SNR band pair; a null previous has its own band."""
    current_band, previous_band = (
        " + ".join(f"int({column} >= {SNR_LIMIT + edge})" for edge in _BAND_EDGES)
        for column in ("snr", "previous_snr")
    )
    return F.expr(
        f"({current_band}) * {_NUM_BANDS + 1} + coalesce({previous_band}, {_NUM_BANDS})"
    )


def _smoothed_red_rate(
    red: ArrayLike, total: ArrayLike, prior_rate: ArrayLike, prior_count: int
) -> np.ndarray:
    """Return the red rate, smoothed by adding `prior_count` pseudo-examples at `prior_rate`."""
    return (red + prior_count * prior_rate) / (total + prior_count)


@dataclass(frozen=True)
class RedForecastModel(SavedModel):
    """A lookup table of the probability of a red next reading for each pair of SNR bands.

    Smoothing is hierarchical: a sparse cell shrinks towards its current band, the band towards its
    colour, and the colour towards the overall rate. Training is a single aggregation, and the
    probabilities are calibrated by construction.
    """

    probabilities: list[float]

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit on the rows of `build_forecast_examples` that have a next reading."""
        count_exprs = [F.expr("count(next_red)"), F.expr("count_if(next_red = 1)")]
        counts = examples.groupBy(_cell_index()).agg(*count_exprs)
        total, red = np.zeros((2, _NUM_BANDS, _NUM_BANDS + 1))
        for cell, cell_total, cell_red in counts.collect():
            total.flat[cell], red.flat[cell] = cell_total, cell_red

        base_rate = red.sum() / max(total.sum(), 1)
        colour_rates = np.empty(_NUM_BANDS)
        for colour in (slice(0, _NUM_RED_BANDS), slice(_NUM_RED_BANDS, _NUM_BANDS)):
            colour_red = red[colour].sum()
            colour_total = total[colour].sum()
            colour_rates[colour] = _smoothed_red_rate(
                colour_red, colour_total, base_rate, _COLOUR_PRIOR
            )
        band_rates = _smoothed_red_rate(
            red.sum(axis=1), total.sum(axis=1), colour_rates, _CELL_PRIOR
        )
        return cls(
            _smoothed_red_rate(red, total, band_rates[:, None], _CELL_PRIOR)
            .ravel()
            .tolist()
        )

    def predict(self) -> Column:
        """Return the probability of a red next reading for each `build_forecast_examples` row."""
        lookup = F.expr(
            f"array({', '.join(f'{value!r}D' for value in self.probabilities)})"
        )
        return F.get(lookup, _cell_index())
