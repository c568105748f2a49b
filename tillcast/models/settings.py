"""User-facing settings shared by all jobs that fit the additive model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillcast.functions.seasonality import SEASONALITIES
from tillcast.models.additive import AdditiveConfig, fit_packed
from tillcast.models.forecasting import pack_totals
from tillcast.models.prediction import INTERVAL_WIDTH, normal_quantile
from tillcast.operators.cleaning import DEFAULT_OUTLIER_RULE, OutlierRule


@dataclass(frozen=True)
class ModelSettings:
    """Prediction interval width, enabled seasonalities and outlier thresholds.

    Days are kept if ``lower_limit < y <= q3 + fence_factor * (q3 - q1)``.
    """

    interval_width: float = INTERVAL_WIDTH
    yearly: bool = True
    weekly: bool = True
    daily: bool = True
    fence_factor: float = DEFAULT_OUTLIER_RULE.k
    lower_limit: float = DEFAULT_OUTLIER_RULE.lower

    def __post_init__(self) -> None:
        if not 0 < self.interval_width < 1 or self.fence_factor < 0:
            raise ValueError(
                "The interval width must lie between 0 and 1, and the fence factor cannot be negative."
            )

    @property
    def config(self) -> AdditiveConfig:
        """The additive model config for the enabled seasonalities."""
        return AdditiveConfig(
            **{
                name: order if getattr(self, name) else 0
                for name, _, order in SEASONALITIES
            }
        )

    @property
    def rule(self) -> OutlierRule:
        """The outlier rule for the configured thresholds."""
        return OutlierRule(self.fence_factor, self.lower_limit)

    def stamp(self, fitted: DataFrame, horizon: int) -> DataFrame:
        """Add metadata to each fitted model: its ``settings`` as JSON and the z-score ``interval_z``."""
        settings_json = json.dumps(
            {**asdict(self), **asdict(self.config), "horizon": horizon}
        )
        metadata_cols = {
            "settings": lit(settings_json),
            "interval_z": lit(normal_quantile(self.interval_width)),
        }
        return fitted.withColumns(metadata_cols)

    def fit_packed(self, packed: DataFrame, horizon: int) -> DataFrame:
        """Fit packed series and add the settings metadata."""
        return self.stamp(fit_packed(packed, self.config), horizon)

    def fit(self, totals: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
        """Split, clean, pack and fit daily totals."""
        return self.fit_packed(pack_totals(totals, keys, horizon, self.rule), horizon)


DEFAULT_SETTINGS = ModelSettings()
