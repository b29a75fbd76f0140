"""Logistic regression on binned features.

Binning aggregates any number of examples into a bounded table of weighted rows, so the data is read
once regardless of the number of iterations. It also makes the fit independent of row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.sources.workspace import materialize

# L2 penalty strength, measured in examples. It stabilises rare bins and matters less as data grows.
_PRIOR_STRENGTH = 5.0


@dataclass(frozen=True)
class BinnedFeature:
    """A numeric SQL `expression` binned using `edges` as inclusive lower bounds."""

    expression: str
    edges: Sequence[float]

    @property
    def bins(self) -> int:
        """The number of bins, including one below the first edge and one for nulls."""
        return len(self.edges) + 2

    def bin(self) -> Column:
        """Return the row's zero-based bin index, with nulls in bin 0."""
        edge_count_sql = " + ".join(
            f"int(({self.expression}) >= {edge})" for edge in self.edges
        )
        return F.expr(f"coalesce(1 + {edge_count_sql}, 0)")


@dataclass(frozen=True)
class Scorecard:
    """A model whose log-odds are an intercept plus the points for each feature's bin."""

    intercept: float
    points: Sequence[tuple[BinnedFeature, list[float]]] = ()

    @classmethod
    def fit(
        cls, examples: DataFrame, label: str, features: Sequence[BinnedFeature]
    ) -> Scorecard:
        """Fit to a 0/1 `label`, falling back to the smoothed base rate if a class is missing."""
        bins = [feature.bin().alias(f"bin{i}") for i, feature in enumerate(features)]
        bin_counts = examples.groupBy(*bins, label).count()
        # Binning bounds the row count. Sort before materializing to make the fit reproducible.
        training_df = materialize(bin_counts.orderBy(bin_counts.columns))
        positives, total = training_df.agg(
            F.sum(F.col(label) * F.col("count")), F.sum("count")
        ).first()
        if not positives or positives == total:
            positives, total = positives or 0, total or 0
            return cls(math.log((positives + 1) / (total - positives + 1)))

        one_hot = ", ".join(
            f"double(bin{i} = {bin_index})"
            for i, feature in enumerate(features)
            for bin_index in range(feature.bins)
        )
        model = LogisticRegression(
            labelCol=label,
            weightCol="count",
            regParam=_PRIOR_STRENGTH / total,
            standardization=False,
            tol=1e-4,
        ).fit(
            training_df.withColumn(
                "features", array_to_vector(F.expr(f"array({one_hot})"))
            )
        )
        coefficients = iter(model.coefficients.toArray().tolist())
        return cls(
            model.intercept, [(f, list(islice(coefficients, f.bins))) for f in features]
        )

    def probability(self) -> Column:
        """Return the probability that the label is 1, as a native column expression."""
        terms = (F.get(F.lit(points), feature.bin()) for feature, points in self.points)
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
